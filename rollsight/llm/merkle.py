"""A Merkle manifest: one root for a whole dataset, and for every row a witness that proves it belongs.

Rows are leaves of one tree for each group, and the groups' roots are leaves of a last tree.  At every level two
neighbours are hashed together; a last one without a neighbour is hashed alone.

Trees grow by appending.  A task appends one aligned block of leaves at a time: an open subtree keeps partial witnesses
of its leaves, and as soon as its sibling is complete, both extend them and merge.  The roots of the blocks are then appended in
the same way to the tree above, whose witnesses extend those of the blocks' leaves.  No task holds more than a block,
and each round leaves a thousandth of the nodes.

A witness is text with one entry a level, from the leaf up: ``L`` or ``R`` (the side of the sibling) and
the sibling's hash, or ``-`` where there is none.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollsight.llm.tables import small_side, written

BLOCK_LEVELS = 10
_ENTRY = "[LR][0-9a-f]{64}|-"
_LOCAL = (1 << 33) - 1  # bits of monotonically_increasing_id below the partition


def leaf_digest(fields: list[Column]) -> Column:
    """Hash of a row: every field as ``-`` if null, else its byte length, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(witness: Column) -> Column:
    """Hash of a witness's siblings, from the leaf to the root."""
    return F.sha2(F.regexp_replace(witness, "[LR-]", ""), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; it is the dataset's root only if neither was changed."""

    def step(node: Column, entry: Column) -> Column:
        sibling = F.substring(entry, 2, 64)
        return F.sha2(F.when(entry.startswith("L"), F.concat(sibling, node)).when(entry.startswith("R"), F.concat(node, sibling)).otherwise(node), 256)

    return F.aggregate(F.regexp_extract_all(witness, F.lit(_ENTRY), F.lit(0)), leaf, step)


class GrowingTree:
    """A tree under construction: its open subtrees, and the siblings that each leaf has met so far."""

    def __init__(self, leaves: int, levels: int):
        self.levels, self.size = levels, 0
        self.witness = np.full((levels, leaves), b"-", "S65")
        self.open: list[tuple[int, int, bytes]] = []  # level, first leaf, root

    def append(self, node: bytes) -> None:
        """Add the next leaf; every pair of subtrees that it completes is merged."""
        self.size += 1
        self._place(0, self.size - 1, node)

    def _place(self, level: int, first: int, root: bytes) -> None:
        while self.open and self.open[-1][0] == level:
            _, start, left = self.open.pop()
            self.witness[level, start:first] = b"R" + root
            self.witness[level, first : self.size] = b"L" + left
            level, first, root = level + 1, start, _parent(left + root)
        self.open.append((level, first, root))

    def close(self) -> bytes:
        """The root: what is still open is hashed alone until it meets the subtree before it."""
        while self.open[-1][0] < self.levels:
            level, first, root = self.open.pop()
            self._place(level + 1, first, _parent(root))
        return self.open[0][2]


def _parent(children: bytes) -> bytes:
    return sha256(children).hexdigest().encode()


def _grow_block(block: pa.Table, most_levels: int) -> pa.Table:
    """Witnesses of one block's nodes; the block's root stands beside its first node."""
    block = block.sort_by("place")
    levels = min(most_levels, (block["total"][0].as_py() - 1).bit_length())
    tree = GrowingTree(len(block), levels)
    for node in block["node"].to_pylist():
        tree.append(node.encode())
    top = tree.close().decode()
    witness = [b"".join(entries).decode() for entries in tree.witness.T] if levels else [""] * len(block)
    tops = pa.array([top] + [None] * (len(block) - 1), pa.string())
    return block.append_column("witness", pa.array(witness, pa.string())).append_column("top", tops)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``place`` of every node in its tree, from 0 in ``order``, and the tree's ``total``.

    Nodes are sorted by range, so a tree of any size is spread over many tasks; only a count for each tree and partition is
    gathered to find where a partition begins.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order]
    ranged = nodes.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ranged = written(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL)).alias("local")), "leaves")
    counts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("local").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    return ranged.join(small_side(starts), ["tree", "part"]).withColumn("place", F.col("local") + F.col("shift")).drop("part", "local", "shift")


def _witnessed(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``total``, ``node`` and more) with ``witness`` and, at place 0 of each tree, its ``top``."""
    kept = nodes.schema.fields
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", witness string, top string"
    block, size = F.shiftright("place", levels), 1 << levels
    blocks = nodes.groupBy("tree", block).applyInArrow(lambda rows: _grow_block(rows, levels), schema)
    grown = written(blocks, "witnesses")
    if grown.where(F.col("total") > size).isEmpty():
        return grown
    above = grown.where("top IS NOT NULL").select("tree", block.alias("place"), F.shiftright(F.col("total") + (size - 1), levels).alias("total"), F.col("top").alias("node"))
    upper = _witnessed(above, levels).select("tree", F.col("place").alias("block"), F.col("witness").alias("rest"), F.col("top").alias("tree_top"))
    joined = grown.withColumn("block", block).join(upper, ["tree", "block"])
    top = F.when(F.col("place") == 0, F.col("tree_top"))
    return joined.select(*[f.name for f in kept], F.concat("witness", "rest").alias("witness"), top.alias("top"))


def manifest(rows: DataFrame, fields: list[str], group: str, order: str, keep: list[str] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``order``, ``keep``, ``leaf``, ``subroot`` (of the row's group), ``root`` and ``witness`` of every row.

    A leaf is the digest of ``fields``; leaves of a group ascend by ``order`` (nulls first), rows with equal ``order`` by their
    digest, and groups ascend by their UTF-8 bytes.  A null group is a group of its own and comes first.  Equal rows are
    separate leaves.  Other columns play no part.  An empty table gives an empty manifest.  A task appends blocks of
    ``2 ** block_levels`` nodes; the result doesn't depend on it.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(F.col(order).alias("order"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep or [])])
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("rank"), leaf_digest([F.col(f) for f in fields]).alias("node"), kept.alias("kept"))
    grown = written(_witnessed(_placed(leaves, ["rank", "node"]), block_levels), "groups")
    tops = grown.where("top IS NOT NULL").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("node"))
    upper = written(_witnessed(_placed(tops, ["name"]), block_levels), "roots")
    root = upper.where("top IS NOT NULL").select(F.col("top").alias("root"))
    names = upper.select(F.col("name").alias("tree"), F.col("node").alias("subroot"), F.col("witness").alias("rest")).crossJoin(F.broadcast(root))
    return grown.join(small_side(names), "tree").select(
        F.col("kept.order").alias(order), *[F.col(f"kept.keep_{i}").alias(c) for i, c in enumerate(keep or [])],
        F.col("node").alias("leaf"), "subroot", "root", F.concat("witness", "rest").alias("witness"),
    )

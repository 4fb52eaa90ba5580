"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one leaf.  A query walks
the tree best bin first: a priority queue always opens the branch whose centre has the largest
inner product with the query.  How many leaves it visits is calibrated: a few queries are
compared with all vectors, which shows how far visits must widen until the wanted recall is reached.

Equal vectors are searched once.  Only the smallest ids of a vector can appear in a result, so
a vector that fills a third of the table costs no more than any other.
"""

import heapq
from collections.abc import Iterator as Rows
from dataclasses import dataclass, field
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollsight.llm.tables import empty_like, written

SAMPLE = 20_000
BRANCHES = 8
LEAVES = 256
CALIBRATION = 128
BLOCK = 20_000
RESULT = "query_id long, rank int, vec_id long, score double"


@dataclass
class Tree:
    """Inner node i has the rows of ``centres[i]``; ``children[i]`` names the node under each, or leaf l as ``-1 - l``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def file(self, x: np.ndarray) -> np.ndarray:
        """Leaf of each vector: down the nearest centres."""
        found = np.zeros(len(x), np.int64)
        open_ = [(0, np.arange(len(x)))]
        while open_:
            node, rows = open_.pop()
            part = _nearest(x[rows], self.centres[node])
            for i, child in enumerate(self.children[node]):
                if child < 0:
                    found[rows[part == i]] = -1 - child
                elif (part == i).any():
                    open_.append((child, rows[part == i]))
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising branch first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                for near, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                    heapq.heappush(queue, (-near, child))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _split(x: np.ndarray, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """k-means: centres that own at least one row, and the part of each row."""
    centres = x[rng.choice(len(x), BRANCHES, replace=False)]
    for _ in range(rounds):
        part = _nearest(x, centres)
        centres = np.stack([x[part == i].mean(axis=0) for i in np.unique(part)])
    return centres, _nearest(x, centres)


def grow(sample: np.ndarray) -> Tree:
    """Split the sample again and again, to about ``LEAVES`` leaves; equal rows are not parted."""
    enough = max(BRANCHES, 2 * len(sample) // LEAVES)
    tree, rng = Tree(), np.random.default_rng(7)

    def node(x: np.ndarray, root: bool = False) -> int:
        if len(x) > enough:
            centres, part = _split(x, rng)
        else:
            centres, part = x.mean(axis=0, keepdims=True), np.zeros(len(x), int)
        if len(np.unique(part)) < 2 and not root:
            tree.leaves += 1
            return -tree.leaves
        here = len(tree.centres)
        tree.centres.append(centres)
        tree.children.append([])
        for i in range(len(centres)):
            below = x[part == i]
            if len(below) and len(below) < len(x):
                tree.children[here].append(node(below))
            else:
                tree.leaves += 1
                tree.children[here].append(-tree.leaves)
        return here

    node(sample, root=True)
    return tree


def calibrate(tree: Tree, filed: DataFrame, top: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true ``top`` neighbours of a few queries are met."""
    spot = F.xxhash64("key", F.lit("calibration"))
    asked = _matrix(filed.select("vector", spot.alias("spot")).orderBy("spot").limit(CALIBRATION).toArrow()["vector"])

    def nearest(batches: Rows[pa.RecordBatch]) -> Rows[pa.RecordBatch]:
        score, leaf = np.zeros((len(asked), 0)), np.zeros((len(asked), 0), np.int64)
        for batch in batches:
            score = np.hstack([score, asked @ _matrix(batch.column("vector")).T])
            leaf = np.hstack([leaf, np.broadcast_to(batch.column("leaf").to_numpy(), (len(asked), len(batch)))])
            best = np.argsort(-score, axis=1)[:, :top]
            score, leaf = np.take_along_axis(score, best, 1), np.take_along_axis(leaf, best, 1)
        query = np.repeat(np.arange(len(asked)), score.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(-score.ravel()), pa.array(leaf.ravel(), pa.int32())], ["query", "far", "leaf"])

    place = F.row_number().over(Window.partitionBy("query").orderBy("far"))
    near = filed.select("vector", "leaf").mapInArrow(nearest, "query int, far double, leaf int").withColumn("place", place).where(F.col("place") <= top).collect()
    turn = [{leaf: n for n, leaf in enumerate(tree.visits(q), 1)} for q in asked]
    needed = sorted(turn[r["query"]][r["leaf"]] for r in near)
    return needed[min(len(needed) - 1, int(recall * len(needed)))]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(top: int):
    """Best ``top`` vectors of one block for each query of one block, with the ids that have them."""

    def search(asked: pa.Table, filed: pa.Table) -> pa.Table:
        x, q, wide = _matrix(filed["vector"]), _matrix(asked["vector"]), min(top, len(filed))
        ids, kept, scores = filed["ids"].combine_chunks(), [], []
        for i in range(0, len(q), 512):
            part = q[i : i + 512]
            best = np.argpartition(-(part @ x.T), wide - 1, axis=1)[:, :wide]
            # Summed one by one, a score does not depend on the block it was found in.
            scores.append(-(x[best] * part[:, None, :]).sum(axis=2).ravel())
            kept.append(best.ravel())
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), ids.take(pa.array(np.concatenate(kept)))], ["far", "ids"])
        return pa.table({"key": asked["key"], "found": pa.ListArray.from_arrays(pa.array(np.arange(len(q) + 1) * wide, pa.int32()), found)})

    return lambda asked, filed: search(asked, filed) if len(asked) and len(filed) else NOTHING


NOTHING = pa.table({"key": pa.array([], pa.int64()), "found": pa.array([], pa.list_(pa.struct([("far", pa.float64()), ("ids", pa.list_(pa.int64()))])))})


def nearest_neighbours(vectors: DataFrame, query: Column, top: int = 20, recall: float = 0.95, sample_size: int = SAMPLE) -> DataFrame:
    """For each row where ``query`` holds, its ``top`` nearest other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Nearness is the inner product in double precision; ties go to
    the smaller id.  Rows with a null id, vectors that are null, zero or not finite, and vectors
    of another length than most take no part.  A repeated id counts as often as it occurs.  The tree
    is fitted on about ``sample_size`` different vectors; all are indexed.
    """
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").alias("vector"), F.coalesce(query, F.lit(False)).alias("asks"))
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark = vectors.sparkSession
    if lengths is None:
        return empty_like(spark, RESULT)
    rows = good.where(F.size("vector") == lengths["n"]).withColumn("key", F.xxhash64("vector"))
    # A query drops itself from its result, so one id more than wanted is kept.
    first = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    few = rows.select("key", "vec_id").withColumn("place", first).where(F.col("place") <= top + 1).groupBy("key").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    each = rows.groupBy("key").agg(F.any_value("vector").alias("vector"), F.max("asks").alias("asks"))
    different = written(each.join(few, "key"), "different-vectors")

    spot = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1_000_000))
    drawn = different.where(spot < 1_000_000 * sample_size / max(1, different.count())).orderBy("key").select("vector").toArrow()
    if not len(drawn):
        drawn = different.limit(1).select("vector").toArrow()
    sample = _matrix(drawn["vector"])
    tree = grow(sample)
    sent = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def leaf_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(sent.value.file(_matrix(batch)) if len(batch) else [], pa.int32())

    filed = written(different.withColumn("leaf", leaf_of("vector")), "filed-vectors")
    most = calibrate(tree, filed, top, recall)
    held = {r["leaf"]: (r["n"], r["ids"]) for r in filed.groupBy("leaf").agg(F.count("*").alias("n"), F.sum(F.size("ids")).alias("ids")).collect()}

    @F.arrow_udf("array<int>")
    def leaves_for(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chosen = []
            for q in _matrix(batch) if len(batch) else []:
                mine, seen = [], 0
                for n, leaf in enumerate(sent.value.visits(q)):
                    if n >= most and seen > top:
                        break
                    if leaf in held:
                        mine.append(leaf)
                        seen += held[leaf][1]
                chosen.append(mine)
            yield pa.array(chosen, pa.list_(pa.int32()))

    asked = written(filed.where("asks").select("key", "vector", F.explode(leaves_for("vector")).alias("leaf")), "leaf-visits")
    # A leaf with many vectors or queries is cut into blocks, each pair of blocks being one group.
    asks = asked.groupBy("leaf").agg(F.count("*").alias("asks"))
    cuts = F.broadcast(filed.groupBy("leaf").count().join(asks, "leaf").select(
        "leaf", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"), F.ceil(F.col("asks") / BLOCK).cast("int").alias("turns")))
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("key", F.lit("block")), F.col(n)).cast("int")
    left = asked.join(cuts, "leaf").select("leaf", own("turns").alias("turn"), upto("parts").alias("part"), "key", "vector")
    right = filed.join(cuts, "leaf").select("leaf", own("parts").alias("part"), upto("turns").alias("turn"), "vector", "ids")
    by = ["leaf", "part", "turn"]
    found = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(_search(top + 1), "key long, found array<struct<far: double, ids: array<long>>>")
    classes = found.groupBy("key").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, top + 1).alias("found"))
    each_id = F.transform("found", lambda x: F.transform(x["ids"], lambda i: F.struct(x["far"].alias("far"), i.alias("vec_id"))))
    best = classes.select("key", F.slice(F.sort_array(F.flatten(each_id)), 1, top + 1).alias("found"))

    queries = rows.where("asks").select("key", F.col("vec_id").alias("query_id"))
    others = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return queries.join(best, "key").select("query_id", F.posexplode(F.slice(others, 1, top)).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score"))

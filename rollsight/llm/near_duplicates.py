"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents with the same set of word shingles form one class, whatever their number.  Class
signatures are cut into bands; classes that agree in a band are candidates.  A candidate pair
is compared one batch of signature values after another, and dropped as soon as the
posterior probability that its similarity reaches the threshold falls below the chosen miss
probability.  Survivors are checked on their full shingle sets.
"""

from functools import reduce
from math import comb
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollsight.llm.components import connected_components
from rollsight.llm.tables import written
from rollsight.llm.words import chunks, combine, hash_words, mix

BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
BATCH = 25
BLOCK, SLICE = 1_000, 4_096
_rng = np.random.default_rng(9)
_FLIP = _rng.integers(0, 2**32, (HASHES, 1), dtype=np.uint32)
_TIMES = _rng.integers(0, 2**31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles; a shorter text is one shingle."""
    words, bounds = hash_words(texts)
    grams = words
    for i in range(1, width):
        grams = combine(grams[:-1], words[i:]) if len(grams) > 1 else grams[:0]
    found = []
    for i, j in zip(bounds[:-1], bounds[1:]):
        if j - i >= width:
            found.append(np.unique(grams[i : j - width + 1]))
        else:
            found.append(mix(reduce(combine, np.split(words[i:j], j - i)) + np.uint64(j - i)) if j > i else words[:0])
    return found


def _signature(shingles: np.ndarray) -> bytes:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 4096):
        least = np.minimum(least, ((low[i : i + 4096] ^ _FLIP) * _TIMES).min(axis=1))
    return least.tobytes()


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def sketch(text: Column, width: int) -> Column:
    """Struct of ``class`` (hash of the shingle set), ``n_shingles`` and the MinHash ``signature``."""

    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [s for _, part in chunks(batch) for s in shingle_sets(part, width)]
            yield pa.StructArray.from_arrays([
                pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array([_signature(s) if len(s) else None for s in sets], pa.binary()),
            ], ["class", "n_shingles", "signature"])

    return F.arrow_udf(sketches, "class long, n_shingles long, signature binary")(text)


def full_set(text: Column, width: int) -> Column:
    """Struct of ``class`` and the sorted shingle hashes as bytes."""

    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [s for _, part in chunks(batch) for s in shingle_sets(part, width)]
            yield pa.StructArray.from_arrays([pa.array([_set_hash(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], ["class", "shingles"])

    return F.arrow_udf(sets, "class long, shingles binary")(text)


def _band_keys(signature: Column) -> Column:
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.to_pylist()), np.uint32).reshape(len(batch), BANDS, ROWS).astype(np.uint64)
            band = np.broadcast_to(mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(1)), rows.shape[:2])
            for i in range(ROWS):
                band = combine(band, rows[:, :, i])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * BANDS, pa.int32()), pa.array(band.ravel().view(np.int64)))

    return F.arrow_udf(keys, "array<long>")(signature)


def fewest_matches(threshold: float, miss: float, hashes: int = HASHES, batch: int = BATCH) -> list[tuple[int, int]]:
    """After n compared values, the fewest matches at which a pair stays: (n, matches).

    With a uniform prior, m matches in n leave the similarity Beta(m + 1, n - m + 1), which is above t with
    the probability that n + 1 draws at rate t succeed at most m times.
    """
    above = lambda m, n: sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
    return [(n, next(m for m in range(n + 1) if above(m, n) >= miss)) for n in range(batch, hashes + 1, batch)]


def _likely(left: Column, right: Column, threshold: float, miss: float) -> Column:
    """Whether a pair of signatures survives every batch."""
    limits = fewest_matches(threshold, miss)

    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, HASHES) for x in (a, b))
            alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
            for n, least in limits:
                matches[alive] += (a[alive, n - BATCH : n] == b[alive, n - BATCH : n]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield pa.array(np.isin(np.arange(len(a)), alive))

    return F.arrow_udf(judge, "boolean")(left, right)


def _overlap(left: Column, right: Column) -> Column:
    """Number of shingles that two full sets share."""

    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            yield pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())

    return F.arrow_udf(count, "long")(left, right)


def _halves(shingles: Column) -> Column:
    """The upper 32 bits of every shingle of a full set."""

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([(np.frombuffer(x.as_buffer(), np.uint64) >> np.uint64(32)).astype(np.uint32).tobytes() for x in batch], pa.binary())

    return F.arrow_udf(cut, "binary")(shingles)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of elements that each two of the sets share, as products of their incidence matrices."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1
    used = counts[column] > 1
    row, column = row[used], rank[column[used]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, SLICE):
        a, b = np.searchsorted(column, (first, first + SLICE))
        held = np.zeros((len(sets), SLICE), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    return shared


def _block_links(percent: int):
    """Links that connect the similar classes of one block: one fewer than it has classes, at most."""

    def link(block: pa.Table) -> pa.Table:
        classes, groups = block["class"].to_numpy(), block["group"].to_numpy()
        sets = [np.unique(np.frombuffer(x.as_buffer(), np.uint32)) for x in block["halves"]]
        size, shared = np.array([len(s) for s in sets]), _overlaps(sets)
        similar = (groups[:, None] == groups) | (100 * shared >= percent * (size[:, None] + size - shared))
        unseen, left, right = np.ones(len(classes), bool), [], []
        for root in range(len(classes)):
            open_ = [root] if unseen[root] else []
            unseen[root] = False
            while open_:
                here = open_.pop()
                new = np.flatnonzero(similar[here] & unseen)
                unseen[new] = False
                open_ += new.tolist()
                new = new[groups[new] != groups[here]]
                left.append(np.full(len(new), classes[here]))
                right.append(classes[new])
        return pa.table({"a": pa.array(np.concatenate(left), pa.int64()), "b": pa.array(np.concatenate(right), pa.int64())})

    return link


class _Linker:
    """Confirms candidate pairs of classes."""

    def __init__(self, docs: DataFrame, sketches: DataFrame, classes: DataFrame, width: int, percent: int, miss: float):
        self.docs, self.sketches, self.classes = docs, sketches, classes
        self.width, self.percent, self.miss = width, percent, miss

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs (``a``, ``b``) whose full sets are similar enough."""
        side = lambda name: self.classes.select(F.col("class").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("signature").alias(f"s_{name}"))
        sized = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b"))
        likely = written(sized.where(_likely(F.col("s_a"), F.col("s_b"), self.percent / 100, self.miss)).select("a", "b", "n_a", "n_b"), "likely-pairs")
        sets = self.full_sets(likely.select(F.explode(F.array("a", "b")).alias("class")).distinct())
        side = lambda name: sets.select(F.col("class").alias(name), F.col("shingles").alias(f"set_{name}"))
        shared = _overlap(F.col("set_a"), F.col("set_b"))
        return likely.join(side("a"), "a").join(side("b"), "b").withColumn("shared", shared).where(100 * F.col("shared") >= self.percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")

    def full_sets(self, wanted: DataFrame) -> DataFrame:
        """``class`` and ``shingles`` of the wanted classes, each from one of its texts."""
        texts = self.sketches.join(wanted, "class", "left_semi").groupBy("class").agg(F.min("text_key").alias("text_key"))
        keyed = self.docs.select(F.xxhash64("text").alias("text_key"), "text").join(texts.select("text_key"), "text_key", "left_semi")
        return written(keyed.dropDuplicates(["text_key"]).select(full_set(F.col("text"), self.width).alias("s")).select("s.*"), "shingle-sets")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-6, star_rounds: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``width``-word shingles share at least ``percent`` % of their union;
    ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept`` marks one text of each group, with that id
    (null only if no row of the group has one).
    Null, empty and wordless texts have no shingle and are linked with nothing.

    Within a band's bucket, each class is first compared with one other, chosen anew in every
    round; classes already joined are left out.  What then is still apart in a bucket is compared in blocks of
    bounded size.  A block multiplies its sets as matrices and returns only links that connect its
    groups, so no connection is lost and no table of pairs is made.
    """
    sketches = written(docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketch(F.col("text"), width).alias("s")).select("doc_id", "text_key", "s.*"), "sketches")
    named = sketches.where("n_shingles > 0")
    classes = written(named.groupBy("class", "n_shingles").agg(F.min("signature").alias("signature")), "shingle-classes")
    buckets = written(classes.select("class", F.explode(_band_keys(F.col("signature"))).alias("bucket")), "bands")
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = written(buckets.join(shared, "bucket", "left_semi"), "shared-bands")
    linker = _Linker(docs, sketches, classes, width, percent, miss)
    links, tried, groups = None, None, None

    def test(pairs: DataFrame) -> None:
        nonlocal links, tried, groups
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
        new = written(ordered if tried is None else ordered.join(tried, ["a", "b"], "left_anti"), "candidate-pairs")
        tried = new if tried is None else tried.union(new)
        found = written(linker.confirm(new), "confirmed-links")
        links = found if links is None else links.union(found)
        groups = connected_components(links)

    def apart() -> DataFrame:
        """Members of buckets that hold more than one group."""
        if groups is None:
            return members.withColumn("group", F.col("class"))
        now = members.join(groups.withColumnRenamed("node", "class"), "class", "left").select("bucket", "class", F.coalesce("component", "class").alias("group"))
        split = now.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        return now.join(split.select("bucket"), "bucket", "left_semi")

    for number in range(star_rounds):
        open_ = written(apart(), "open-bands")
        chosen = open_.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("class", F.lit(number)).alias("order"), "class", "group")).alias("centre"))
        test(open_.join(chosen, "bucket").where("group != centre.group").select(F.col("class").alias("a"), F.col("centre.class").alias("b")))
    open_ = written(apart(), "open-bands")
    halves = linker.full_sets(open_.select("class").distinct()).select("class", _halves(F.col("shingles")).alias("halves"))
    parts = open_.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("class", F.lit("block")), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = open_.join(parts, "bucket").select("bucket", "class", "group", part.alias("part"), other.alias("other"))
    blocks = placed.select("bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "class", "group").join(halves, "class")
    test(blocks.groupBy("bucket", "i", "j").applyInArrow(_block_links(percent), "a long, b long"))

    grouped = sketches.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("group", F.coalesce("component", "class"))
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    first = grouped.where("n_shingles > 0").groupBy("group").agg(least)
    alone = F.col("n_shingles") == 0
    chosen = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("text_key").eqNullSafe(F.col("first.text_key"))
    return (
        grouped.join(first, "group", "left")
        .select("doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"), (alone | chosen).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, the one with the smallest ``doc_id`` (see :func:`near_duplicates`)."""
    kept = near_duplicates(docs, width, percent).where("kept")
    key = F.xxhash64("doc_id", "text_key")
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", F.xxhash64("text")))
    return rows.join(kept.select(key.alias("row_key")), "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")

"""Language-model scores from n-gram counts held in a log-frequency Bloom filter.

Counts are quantised to powers of two.  An n-gram seen often enough for level q is stored q times,
as (n-gram, 1) to (n-gram, q), so asking for level after level until one is missing gives its
quantised count, and rare n-grams cost few bits.  About 0.4 % of n-grams never seen are read as
seen (one in 2 ** FIRST_PROBES), and about 6 % of counts as one level too high (one in 2 ** PROBES); a pair
never counts more than either of its words.

A text's probability interpolates the orders.  A quantised count is the least that its level allows, and what it is divided
by is exact for frequent words and the most that the level allows for others.  So the probabilities of all words after a word, and those of
all texts, add up to 1 at most, but for the false hits above.  Word counts are also kept exactly, for the add-one score beside it.

The filter grows with the text it is learned from.  It is cut into shards of bounded size; each is
sent to the workers on its own, and scores the n-grams that belong to it.
"""

from collections.abc import Iterator as Rows
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollsight.llm.tables import written
from rollsight.llm.words import chunks, combine, hash_words, mix, sum_by_text

END = np.uint64(0x5EED0F7E7E4D)
FIRST_PROBES = 8
PROBES = 4
BITS_PER_PROBE = 1.45
GATHERED = 3_000_000
SLICE_KEYS = 1_000_000
SHARD_BYTES = 128 << 20
HEAD_WORDS = 1_000_000
LEVELS = 48


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text, and the bounds of the texts."""
    words, bounds = hash_words(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text begins after an end token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = END
    return combine(before, tokens)


def _gathered(batches: Rows[pa.RecordBatch], keys) -> Rows[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys with their counts, for every few million keys of a task."""
    held, size = [], 0
    for batch in batches:
        for _, part in chunks(batch.column(0)):
            held.append(keys(*_tokens(part)))
            size += len(held[-1])
            if size >= GATHERED:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def word_counts(texts: DataFrame) -> DataFrame:
    """Exact count of every word, the end token included: ``word`` (hash), ``count``."""

    def count(batches: Rows[pa.RecordBatch]) -> Rows[pa.RecordBatch]:
        for words, counts in _gathered(batches, lambda tokens, _: tokens):
            for i in range(0, len(words), 200_000):
                yield pa.RecordBatch.from_arrays([pa.array(words[i : i + 200_000].view(np.int64)), pa.array(counts[i : i + 200_000], pa.int64())], ["word", "count"])

    return texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class FrequencyFilter:
    """Bloom filters side by side, one for each slice of the key space; ``first`` is the shard's first slice."""

    slice_bits: int
    first: int
    starts: np.ndarray
    data: np.ndarray

    def slice_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.slice_bits)).astype(np.int64) - self.first

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key belongs to this shard."""
        part = self.slice_of(keys)
        return (part >= 0) & (part < len(self.starts) - 1)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key of this shard (0: unseen): one after the other is asked for, until one is missing."""
        level, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        part = self.slice_of(keys)
        for q in range(1, LEVELS):
            here = part[left]
            hit = np.ones(len(left), bool)
            for place in _places(_short(keys[left], self.slice_bits), q, self.starts[here + 1] - self.starts[here]):
                place = place + self.starts[here]
                hit &= (self.data[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
            left = left[hit]
            if not len(left):
                break
            level[left] = q
        return level


# Least and most that an n-gram of each level can have occurred.
LEAST = np.array([0.0, *(2.0 ** (q - 1) for q in range(1, LEVELS))])
MOST = np.array([1.0, *(2.0**q - 1 for q in range(1, LEVELS))])


def _short(keys: np.ndarray, slice_bits: int) -> np.ndarray:
    """The 32 bits of a key that follow its slice."""
    return (keys >> np.uint64(32 - slice_bits)) & np.uint64(0xFFFFFFFF)


def _places(short: np.ndarray, level: int, sizes: np.ndarray) -> list[np.ndarray]:
    h = mix(short * np.uint64(64) + np.uint64(level))
    a, b = (h & np.uint64(0xFFFFFFFF)).astype(np.int64), (h >> np.uint64(32)).astype(np.int64)
    return [(a + i * b) % sizes for i in range(FIRST_PROBES if level == 1 else PROBES)]


def _slice_filter(short: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bloom filter of one slice's keys at all their levels, as bytes."""
    levels = np.floor(np.log2(counts)).astype(np.int64) + 1
    probes = levels.sum() * PROBES + len(levels) * (FIRST_PROBES - PROBES)
    bits = np.zeros(64 * int(np.ceil((probes * BITS_PER_PROBE + 1) / 64)), bool)
    for q in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(short[levels >= q], q, len(bits)):
            bits[place] = True
    return np.packbits(bits, bitorder="little")


def ngram_filter(texts: DataFrame, keys, expected: int, shard_bytes: int = SHARD_BYTES) -> list[FrequencyFilter]:
    """Filter over the counts of ``keys`` in all ``texts``, as shards of about ``shard_bytes``.

    Tasks send each slice's sorted 32-bit keys and counts as one block, so counting moves
    about five bytes for each distinct key of a task.
    """
    slice_bits = max(4, int(np.ceil(np.log2(max(1, expected / SLICE_KEYS)))))

    def count(batches: Rows[pa.RecordBatch]) -> Rows[pa.RecordBatch]:
        for found, counts in _gathered(batches, keys):
            part = (found >> np.uint64(64 - slice_bits)).astype(np.int64)
            cuts = np.searchsorted(part, np.arange(2**slice_bits + 1))
            short, counts = _short(found, slice_bits).astype(np.uint32), counts.astype(np.uint32)
            used = np.flatnonzero(np.diff(cuts))
            blocks = [[x[cuts[s] : cuts[s + 1]].tobytes() for s in used] for x in (short, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(blocks[0], pa.binary()), pa.array(blocks[1], pa.binary())], ["slice", "keys", "counts"])

    def build(blocks: pa.Table) -> pa.Table:
        short, counts = (np.concatenate([np.frombuffer(b, np.uint32) for b in blocks.column(c).to_pylist()]) for c in ("keys", "counts"))
        short, place = np.unique(short, return_inverse=True)
        total = np.bincount(place, counts)
        return pa.table({"slice": blocks.column("slice").slice(0, 1), "filter": pa.array([_slice_filter(short.astype(np.uint64), total).tobytes()], pa.binary())})

    built = written(texts.mapInArrow(count, "slice long, keys binary, counts binary").groupBy("slice").applyInArrow(build, "slice long, filter binary"), "ngram-filter")
    sizes = np.zeros(2**slice_bits, np.int64)
    for r in built.select("slice", F.length("filter").alias("n")).collect():
        sizes[r["slice"]] = r["n"]
    shards, first = [], 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), shard_bytes, "right")) + first)
        # A slice without keys gets eight empty bytes.
        room = np.maximum(sizes[first:last], 8)
        starts = np.concatenate(([0], np.cumsum(room)))
        data = np.zeros(starts[-1], np.uint8)
        for r in built.where(F.col("slice").between(first, last - 1)).toLocalIterator():
            at = starts[r["slice"] - first]
            data[at : at + len(r["filter"])] = np.frombuffer(r["filter"], np.uint8)
        shards.append(FrequencyFilter(slice_bits, first, starts * 8, data))
        first = last
    return shards


def _single(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return mix(tokens)


def _head(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, at most ``most``, sorted by hash, with their exact counts."""
    step = F.floor(F.log2("count") * 8)
    room, least = most, None
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        least = r["step"]
    table = counts.where(step >= least).toArrow() if least is not None else counts.limit(0).toArrow()
    words, n = table["word"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(words)
    return words[order], n[order]


SCORE = "n_tokens long, n_known long, head double, score double, rare array<long>"


def _scorer(sent, sent_head, total: int, pair_weight: float):
    """Scores texts with one shard; ``rare`` lists the tokens whose exact count is not in the head."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [_score_chunk(part) for _, part in chunks(batch)]
            yield pa.concat_arrays(rows) if rows else _score_chunk(batch)

    def _score_chunk(texts: pa.Array) -> pa.Array:
        single, pair = sent.value
        known, known_counts = sent_head.value
        tokens, bounds = _tokens(texts)
        distinct, place = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        exact = np.where(known[at] == distinct, known_counts[at], 0) if len(known) else np.zeros(len(distinct), np.int64)
        level = single.levels(mix(distinct))
        least, most = np.where(exact > 0, exact, LEAST[level]), np.where(exact > 0, exact, MOST[level])
        pairs = _pairs(tokens, bounds)
        mine = np.flatnonzero(pair.holds(pairs))
        before = np.roll(place, 1)
        before[bounds[:-1]] = np.searchsorted(distinct, END)
        together = np.minimum(LEAST[pair.levels(pairs[mine])], np.minimum(least[before[mine]], least[place[mine]]))
        model = np.zeros(len(tokens))
        model[mine] = np.log10(pair_weight * together / most[before[mine]] + (1 - pair_weight) * (least[place[mine]] + 1) / total)
        exactly = exact[place]
        rare = np.flatnonzero(exactly == 0)
        return pa.StructArray.from_arrays([
            pa.array(np.diff(bounds), pa.int64()),
            pa.array(sum_by_text(exactly > 0, bounds).astype(np.int64)),
            pa.array(sum_by_text(np.log10(exactly + 1.0), bounds)),
            pa.array(sum_by_text(model, bounds)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(tokens[rare].view(np.int64))),
        ], ["n_tokens", "n_known", "head", "score", "rare"])

    return score


def score_texts(docs: DataFrame, learn: Column, pair_weight: float = 0.3, head_words: int = HEAD_WORDS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for each row of ``docs``, scored by a model of the rows where ``learn`` holds.

    Tokens are the words and one end token; a null text is empty.  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (log10 with
    exact add-one word counts) and ``score`` (log10 under the model: ``pair_weight`` times the share of the
    word after its predecessor, the rest from its own frequency).
    """
    texts = docs.where(learn).select("text")
    counts = written(word_counts(texts), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    base = np.log10(n + v + 1)
    words = ngram_filter(texts, _single, v, 1 << 62)[0]
    head, head_counts = _head(counts, head_words)
    spark = docs.sparkSession
    sent_head = spark.sparkContext.broadcast((head, head_counts))
    identity = F.xxhash64("doc_id", F.coalesce(F.col("text"), F.lit("")))
    scored = None
    for shard in ngram_filter(texts, _pairs, n, shard_bytes):
        score = _scorer(spark.sparkContext.broadcast((words, shard)), sent_head, n + v + 1, pair_weight)
        judged = docs.select("doc_id", identity.alias("id"), (~learn).alias("held_out"), F.arrow_udf(score, SCORE)("text").alias("r"))
        if scored is None:
            scored = written(judged.groupBy("id").agg(F.first(F.struct("doc_id", "held_out", "r.*")).alias("s"), F.count("*").alias("copies")).select("id", "copies", "s.*"), "text-scores")
        else:
            more = judged.select("id", F.col("r.score").alias("more")).dropDuplicates(["id"])
            scored = written(scored.join(more, "id").withColumn("score", F.col("score") + F.col("more")).drop("more"), "text-scores")
    # Words outside the broadcast head are rare, so joining them on the word meets no hot key.
    rare = scored.select("id", F.explode("rare").alias("word")).join(counts, "word").groupBy("id").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("tail"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    every = scored.drop("rare").join(rare, "id", "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return every.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + zero("more_known")).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("head") + zero("tail") - F.col("n_tokens") * F.lit(float(base))).alias("base_score"), "score",
    )

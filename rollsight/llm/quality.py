"""Quality filter: perplexity under a Kneser-Ney word model of trusted text.

The model is an interpolated modified Kneser-Ney trigram model of all trusted texts but those that set the limits.  It is never in
one place: words are dealt out by the word before them, so that the trigrams of the trusted texts meet those of the judged
documents part by part.  Each part gives every document the sum of its words' log probabilities, and the sums are added up.
Only the probabilities of single words are broadcast.  Tokens take more room than their texts, so the documents are judged in
slices, one after the other, and the disk holds the tokens of one slice at a time.  A text is kept if its perplexity does not exceed the limit of its
language, a quantile over trusted texts that the model has not seen.
"""

from collections.abc import Iterator as Rows
from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollsight.llm.tables import shuffles_freed, small_side, written
from rollsight.llm.words import chunks, combine, hash_words, mix, row_of_word, sum_by_text

EDGE = np.uint64(0x1D0C5E0F)
QUANTILE = 0.995
SLACK = 1.25
LEAST_PARTS, PART_BYTES = 64, 32 << 20
CHUNK_ROWS = 1 << 16
SLICES = 3
BACKOFF = np.uint64(0xB0FF << 40)
BLOCKS = "part int, judged boolean, chunk long, n int, tokens binary, texts binary, sizes binary"


@dataclass
class Grams:
    """Every token as a 32-bit hash, with the two before it; a text begins after two edges and ends with one."""

    second: np.ndarray
    before: np.ndarray
    word: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Grams":
        words, bounds = hash_words(texts)
        word = np.insert(words >> np.uint64(32), bounds[1:], EDGE)
        bounds = bounds + np.arange(len(bounds))
        before = np.roll(word, 1)
        before[bounds[:-1]] = EDGE
        second = np.roll(before, 1)
        second[bounds[:-1]] = EDGE
        return cls(second, before, word, bounds)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before << np.uint64(32) | word)


Table = tuple[np.ndarray, np.ndarray]


def _find(table: Table, keys: np.ndarray) -> np.ndarray:
    """Value of each key, NaN where it is missing."""
    known, values = table
    if not len(known):
        return np.full(len(keys), np.nan)
    distinct, place = np.unique(keys.astype(known.dtype, copy=False), return_inverse=True)
    at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
    return np.where(known[at] == distinct, values[at].astype(np.float64), np.nan)[place]


def _discounts(seen: dict[int, int]) -> np.ndarray:
    """What is taken off an n-gram seen once, twice or more often, from the numbers of n-grams seen one to four times."""
    seen = [max(1, seen.get(i, 0)) for i in range(1, 5)]
    rate = seen[0] / (seen[0] + 2 * seen[1])
    return np.array([min(i - 0.1, max(0.1, i - (i + 1) * rate * seen[i] / seen[i - 1])) for i in (1, 2, 3)])


def _off(n: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(n, 3) - 1]


@dataclass
class Singles:
    """What all parts of the model share: probabilities of single words and the discounts of pairs and trigrams.

    ``ranks`` numbers the words from the likeliest, 1, and ``ranked`` holds them in that order; 0 is any other word.
    """

    words: Table
    unknown: float
    pairs: np.ndarray
    trigrams: np.ndarray
    ranks: np.ndarray
    ranked: np.ndarray

    def rank(self, words: np.ndarray) -> np.ndarray:
        return np.nan_to_num(_find((self.words[0], self.ranks), words)).astype(np.uint32)


@dataclass
class WordModel:
    """Log10 probabilities of trigrams and pairs, and back-off weights, for some or all of the middle words."""

    singles: Singles
    table: Table

    @classmethod
    def of(cls, singles: Singles, second: np.ndarray, before: np.ndarray, word: np.ndarray) -> "WordModel":
        """From all tokens that follow the words in ``before``."""
        triples, first, n = np.unique(combine(_pair(second, before), word), return_index=True, return_counts=True)
        second, before, word = second[first], before[first], word[first]
        pairs, first, pair, follows = np.unique(_pair(before, word), return_index=True, return_inverse=True, return_counts=True)
        contexts, context = np.unique(_pair(second, before), return_inverse=True)
        middles, after_one = np.unique(before, return_counts=True)
        middle = np.searchsorted(middles, before[first])
        off_pair, off_triple = _off(follows, singles.pairs), _off(n, singles.trigrams)
        after_two = np.bincount(context, n, len(contexts))
        share_one = np.bincount(middle, off_pair, len(middles)) / after_one
        share_two = np.bincount(context, off_triple, len(contexts)) / after_two
        p_pair = (follows - off_pair) / after_one[middle] + share_one[middle] * _find(singles.words, word[first])
        p_triple = (n - off_triple) / after_two[context] + share_two[context] * p_pair[pair]
        keys = np.concatenate([triples, pairs, mix(contexts ^ BACKOFF), mix(middles ^ BACKOFF)])
        order = np.argsort(keys)
        return cls(singles, (keys[order], np.log10(np.concatenate([p_triple, p_pair, share_two, share_one]))[order].astype(np.float32)))

    def log_probabilities(self, grams: Grams) -> np.ndarray:
        """log10 probability of every token after the two before it."""
        context = _pair(grams.second, grams.before)
        score = _find(self.table, combine(context, grams.word))
        left = np.flatnonzero(np.isnan(score))
        pair = _find(self.table, _pair(grams.before[left], grams.word[left]))
        deeper = np.flatnonzero(np.isnan(pair))
        rest = left[deeper]
        single = np.log10(np.nan_to_num(_find(self.singles.words, grams.word[rest]), nan=self.singles.unknown))
        pair[deeper] = np.nan_to_num(_find(self.table, mix(grams.before[rest] ^ BACKOFF))) + single
        score[left] = np.nan_to_num(_find(self.table, mix(context[left] ^ BACKOFF))) + pair
        return score


def _planes(values: np.ndarray) -> bytes:
    """First bytes, then second bytes and so on, which compress better."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def dealt_tokens(texts: DataFrame, parts: int, judged: bool, sent: Broadcast | None = None) -> DataFrame:
    """Every token of ``text`` with the two before it, in blocks by part and chunk of texts; the word before it decides on the part.

    Words are hashes or, if ``Singles`` are sent, their shorter ranks.  The first block of a chunk also holds the hashes
    of its texts, from column ``text_hash``, and their numbers of tokens.
    """

    def deal(batches: Rows[pa.RecordBatch]) -> Rows[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(1).to_numpy()
            for start, texts in chunks(batch.column(0), rows=CHUNK_ROWS):
                grams, ids = Grams.of(texts), hashes[start : start + len(texts)]
                chunk = int(np.bitwise_xor.reduce(mix(ids.view(np.uint64) + np.arange(len(ids), dtype=np.uint64))).view(np.int64))
                part = grams.before % np.uint64(parts)
                order = np.argsort(part << np.uint64(32) | grams.before, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                words = [(sent.value.rank(x) if sent else x.astype(np.uint32))[order] for x in (grams.second, grams.before, grams.word)]
                columns = [*words, row_of_word(grams.bounds).astype(np.uint16)[order]]
                heads = [ids.tobytes(), np.diff(grams.bounds).astype(np.int32).tobytes()]
                rows = []
                for i in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[i], cuts[i + 1]
                    packed = pa.compress(b"".join(_planes(x[a:b]) for x in columns), "zstd", asbytes=True)
                    rows.append((int(i), judged, chunk, int(b - a), packed, *([None, None] if rows else heads)))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    names = ["part", "judged", "chunk", "n", "tokens", "texts", "sizes"]
    kinds = [pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return texts.select("text", "text_hash").mapInArrow(deal, BLOCKS)


def _unpacked(tokens: bytes, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``second``, ``before``, ``word`` and the place of the text of each token in a block."""
    planes = np.frombuffer(pa.decompress(tokens, 14 * n, "zstd", asbytes=True), np.uint8).reshape(14, n)
    second, before, word = (np.ascontiguousarray(planes[i : i + 4].T).view(np.uint32)[:, 0].astype(np.uint64) for i in (0, 4, 8))
    return second, before, word, np.ascontiguousarray(planes[12:].T).view(np.uint16)[:, 0]


def _joined(blocks: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate([np.zeros(0, np.uint64), *(b[i] for b in blocks)]) for i in range(3)]


def _read(tokens: pa.Array, sizes: pa.Array) -> list[tuple[np.ndarray, ...]]:
    return [_unpacked(t, n) for t, n in zip(tokens.to_pylist(), sizes.to_pylist())]


def singles_of(blocks: DataFrame, parts: int) -> Singles:
    """From dealt tokens; without any word, every text is equally likely."""

    def count(batches: Rows[pa.RecordBatch]) -> Rows[pa.RecordBatch]:
        second, before, word = _joined([block for batch in batches for block in _read(batch.column(0), batch.column(1))])
        _, first, n = np.unique(combine(_pair(second, before), word), return_index=True, return_counts=True)
        before, word = before[first], word[first]
        _, first, follows = np.unique(_pair(before, word), return_index=True, return_counts=True)
        for kind, (keys, counts) in enumerate(np.unique(x, return_counts=True) for x in (word[first], follows[follows <= 4], n[n <= 4])):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], ["kind", "key", "n"])

    counted = blocks.repartition(parts, "part").select("tokens", "n").mapInArrow(count, "kind int, key long, n long")
    found = counted.groupBy("kind", "key").agg(F.sum("n").alias("n")).toArrow()
    kind, keys, n = (found.column(c).to_numpy() for c in ("kind", "key", "n"))
    pairs, trigrams = (_discounts(dict(zip(keys[kind == k].tolist(), n[kind == k].tolist()))) for k in (1, 2))
    words, n = keys[kind == 0].astype(np.uint64), n[kind == 0]
    off = _off(n, _discounts(dict(enumerate(np.bincount(n[n <= 4]).tolist()))))
    total = n.sum()
    unknown = (off.sum() / total if total else 1.0) / (len(words) + 1)
    order = np.argsort(words)
    words, n, off = words[order].astype(np.uint32), n[order], off[order]
    likeliest, ranks = np.argsort(-n, kind="stable"), np.zeros(len(n), np.uint32)
    ranks[likeliest] = np.arange(1, len(n) + 1)
    return Singles((words, ((n - off) / max(1, total) + unknown).astype(np.float32)), float(unknown), pairs, trigrams, ranks, np.concatenate([np.zeros(1, np.uint32), words[likeliest]]))


def _hashed(texts: DataFrame) -> DataFrame:
    return texts.where("text is not null").select("text", F.xxhash64("text").alias("text_hash"))


def fit(texts: DataFrame) -> WordModel:
    """The whole model in memory, for texts that are few enough for that."""
    blocks = dealt_tokens(_hashed(texts), 1, False)
    found = blocks.select("tokens", "n").toArrow()
    return WordModel.of(singles_of(blocks, 1), *_joined(_read(found["tokens"], found["n"])))


def perplexity(text: Column, sent: Broadcast) -> Column:
    """Perplexity of the whole text under the broadcast model, its end included; null for a text without words."""

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.zeros(0)]
            for _, part in chunks(batch):
                grams = Grams.of(part)
                n = np.diff(grams.bounds)
                found.append(np.where(n > 1, 10 ** np.minimum(300, -sum_by_text(sent.value.log_probabilities(grams), grams.bounds) / n), np.nan))
            yield pa.array(np.concatenate(found), pa.float64(), from_pandas=True)

    return F.arrow_udf(judge, "double")(text)


def perplexities(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """``text_hash`` and ``perplexity`` of every different text of ``texts`` under the model of all texts of ``trusted``; both have ``text`` and ``text_hash``.

    Each slice of ``texts`` is judged and written before the next one starts.
    """
    parts = LEAST_PARTS + (trusted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    sent = texts.sparkSession.sparkContext.broadcast(singles_of(dealt_tokens(trusted, parts, False), parts))

    def judge(batches: Rows[pa.RecordBatch]) -> Rows[pa.RecordBatch]:
        """The tokens to learn from come first in each part."""
        last, seen, model = None, [], None
        for batch in batches:
            sums = []
            for row in zip(*(batch.column(c) for c in ("part", "judged", "n", "tokens"))):
                part, judged, n, tokens = (x.as_py() for x in row)
                if part != last:
                    last, seen, model = part, [], None
                *ranks, text = _unpacked(tokens, n)
                second, before, word = (sent.value.ranked[x].astype(np.uint64) for x in ranks)
                if not judged:
                    seen.append((second, before, word))
                    continue
                if model is None:
                    model, seen = WordModel.of(sent.value, *_joined(seen)), []
                sums.append(np.bincount(text, model.log_probabilities(Grams(second, before, word, np.array([0, n])))).astype(np.float32).tobytes())
            rows = batch.filter(batch.column("judged"))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("chunk", "part", "texts", "sizes")), pa.array(sums, pa.binary())], ["chunk", "part", "texts", "sizes", "sums"])

    def add_up(blocks: pa.Table) -> pa.Table:
        """Equal chunks have equal blocks, of which one counts."""
        found = {r["part"]: r for r in blocks.to_pylist()}
        head = next(r for r in found.values() if r["texts"])
        n, total = np.frombuffer(head["sizes"], np.int32), np.zeros(len(head["sizes"]) // 4)
        for part in sorted(found):
            sums = np.frombuffer(found[part]["sums"], np.float32)
            total[: len(sums)] += sums
        x = np.where(n > 1, 10 ** np.minimum(300, -total / n), np.nan)
        return pa.table([pa.array(np.frombuffer(head["texts"], np.int64)), pa.array(x, from_pandas=True)], ["text_hash", "perplexity"])

    def judged(some: DataFrame) -> DataFrame:
        blocks = dealt_tokens(trusted, parts, False, sent).union(dealt_tokens(some, parts, True, sent)).repartition(parts, "part").sortWithinPartitions("part", "judged")
        sums = blocks.mapInArrow(judge, "chunk long, part int, texts binary, sizes binary, sums binary")
        found = sums.groupBy("chunk").applyInArrow(add_up, "text_hash long, perplexity double")
        return found.groupBy("text_hash").agg(F.min("perplexity").alias("perplexity"))

    slices = [texts.where(F.pmod("text_hash", F.lit(SLICES)) == i) for i in range(SLICES)]
    return reduce(DataFrame.union, [written(judged(some), "perplexities") for some in slices])


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``lang`` of all documents labelled good and not toxic, one for each different text of a language.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Only ids and hashes of texts are joined and compared; the texts are read after that.
    """
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    hashed = docs.where("text is not null").select("doc_id", "lang", F.xxhash64("text").alias("hash"))
    ids = hashed.join(good, "doc_id", "left_semi").groupBy("lang", "hash").agg(F.min("doc_id").alias("doc_id"))
    return docs.join(small_side(written(ids.select("doc_id").distinct(), "trusted-ids")), "doc_id", "left_semi").select("text", "lang")


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, slack: float = SLACK) -> DataFrame:
    """``docs`` with ``perplexity``, the ``max_perplexity`` of its language and ``good``.

    ``trusted`` has ``text`` and ``lang``.  Half of its different texts train the model, and the others set the
    limit of their language: ``slack`` times the ``quantile`` of their perplexities.  A language without trusted texts, null
    included, gets the highest limit of all.  A text without words is not good.  Without any
    trusted text everything that has words is good.  Columns of these names are replaced.
    """
    fold = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(2))
    with shuffles_freed(docs.sparkSession):
        known = written(trusted.where("text is not null").select("text", "lang").distinct().select("text", "lang", F.xxhash64("text").alias("text_hash"), fold.alias("fold")), "trusted-texts")
        held, texts = known.where("fold = 1"), _hashed(docs)
        others = written(held.select("text_hash").join(texts.select("text_hash"), "text_hash", "left_anti"), "other-texts")
        texts = texts.union(held.join(small_side(others), "text_hash", "left_semi").select("text", "text_hash"))
        found = perplexities(texts, known.where("fold = 0"))
    limits = {r["lang"]: r["q"] * slack for r in held.where("lang is not null").select("lang", "text_hash").join(found, "text_hash").groupBy("lang").agg(F.percentile("perplexity", F.lit(quantile)).alias("q")).collect() if r["q"] is not None}
    limit = F.lit(max(limits.values(), default=float("inf")))
    for lang, most in limits.items():
        limit = F.when(F.col("lang") == lang, most).otherwise(limit)
    judged = docs.withColumn("judged_text", F.xxhash64("text")).join(small_side(found.toDF("judged_text", "judged_perplexity")), "judged_text", "left")
    judged = judged.withColumn("perplexity", F.col("judged_perplexity")).withColumn("max_perplexity", limit).drop("judged_text", "judged_perplexity")
    return judged.withColumn("good", F.coalesce(F.col("perplexity") <= F.col("max_perplexity"), F.lit(False)))

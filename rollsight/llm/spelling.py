"""Spelling variants: words one edit apart, grouped under the form that is clearly the most frequent.

Every beginning of a word is a node of a trie, every ending a node of a second trie over the reversed words.  A dictionary
numbers the nodes of both.  Leaving out one letter of a word gives a pair of numbers (the beginning before it, the ending after it),
and so does cutting the word between two letters.  Two words of equal length that share a left-out pair differ
in that letter alone; a left-out pair of one word that equals a cut of another shows that one letter was inserted.  So
equal pairs find exactly the words one edit apart, each once, without comparing words.  A pair is shared by
as many words as the alphabet has letters at most, which bounds every group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollsight.llm.tables import small_side, written
from rollsight.llm.words import chunks

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
CUT, LEFT_OUT, AGAIN = 0, 1, 2  # AGAIN: the letter left out repeats the one before it


def letter_runs(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``key``, ``word`` and ``n`` for each different word of each whole text: longest runs of Latin letters, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(batch["text"]):
                rows, words, counts = [], [], []
                for row, content in enumerate(part.cast(pa.binary()).to_pylist(), first):
                    found = Counter(LETTERS.findall(content.lower().decode()))  # bytes are lower-cased in ASCII only
                    rows += [row] * len(found)
                    words += found
                    counts += found.values()
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(rows, pa.int64())), pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["key", "word", "n"])

    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.mapInArrow(count, f"key {docs.schema[key].dataType.simpleString()}, word string, n long").withColumnRenamed("key", key)


def _node_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key of every beginning and ending of every word: a 128-bit digest that grows by a letter at a time."""
    for batch in batches:
        for first, part in chunks(batch["word"], 1 << 16):
            keys, sizes = [], []
            for word in part.to_pylist():
                for side, letters in ((b"<", word), (b">", word[::-1])):
                    grown = blake2b(side, digest_size=16)
                    keys.append(grown.digest())
                    for letter in letters:
                        grown.update(letter.encode())
                        keys.append(grown.digest())
                sizes.append(2 * len(word) + 2)
            at = np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])
            yield pa.RecordBatch.from_arrays([part.take(pa.array(np.repeat(np.arange(len(part)), sizes))), pa.array(at), pa.array(keys, pa.binary())], ["word", "at", "key"])


def _pairs(counts: DataFrame) -> DataFrame:
    """``word``, ``n`` and the number pair of each of its cuts and left-out letters."""
    keys = written(counts.select("word").mapInArrow(_node_keys, "word string, at int, key binary"), "trie-keys")
    nodes = written(keys.select("key").distinct().select("key", F.monotonically_increasing_id().alias("node")), "trie-nodes")
    numbered = keys.join(nodes, "key").groupBy("word").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "node"))), lambda x: x["node"]).alias("nodes"))
    length = F.char_length("word")

    def pair(at: Column, left_out: Column, role: Column) -> Column:
        beginning, ending = F.get("nodes", at), F.get("nodes", 2 * length + 1 - at - left_out)
        return F.struct(beginning.alias("beginning"), ending.alias("ending"), role.alias("role"))

    cuts = F.transform(F.sequence(F.lit(0), length), lambda at: pair(at, F.lit(0), F.lit(CUT)))
    letter = lambda at: F.substring(F.col("word"), at + 1, F.lit(1))
    outs = F.transform(F.sequence(F.lit(0), length - 1), lambda at: pair(at, F.lit(1), F.when((at > 0) & (letter(at) == letter(at - 1)), AGAIN).otherwise(LEFT_OUT)))
    return numbered.join(counts, "word").select("word", "n", F.inline(F.concat(cuts, outs)))


def near_words(counts: DataFrame) -> DataFrame:
    """For every word (``word``, ``n``) with others one edit away: their number ``n_near`` and the ``best`` of them.

    ``best`` holds ``less`` (minus its count) and ``word``: the most frequent one, and of equals the first in code-point order.
    """
    member = F.struct((-F.col("n")).alias("less"), "word", "role")
    groups = _pairs(counts).groupBy("beginning", "ending").agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1)
    groups = groups.select(
        "all", F.filter("all", lambda m: m["role"] != CUT).alias("outs"), F.filter("all", lambda m: m["role"] == LEFT_OUT).alias("first_outs"), F.get(F.filter("all", lambda m: m["role"] == CUT), F.lit(0)).alias("cut")
    )

    def found(m: Column) -> Column:
        """What this pair tells a word: only the cut sees the longer words, and each of those sees the cut once."""
        other = F.when(F.get("outs", F.lit(0))["word"] == m["word"], F.get("outs", F.lit(1))).otherwise(F.get("outs", F.lit(0)))
        sees_cut = (m["role"] == LEFT_OUT) & F.col("cut").isNotNull()
        best = F.when(m["role"] == CUT, F.get("first_outs", F.lit(0))).when(sees_cut, F.array_min(F.array(other, F.col("cut")))).otherwise(other)
        n_near = F.when(m["role"] == CUT, F.size("first_outs")).otherwise(F.size("outs") - 1 + sees_cut.cast("int"))
        return F.struct(m["word"].alias("word"), n_near.alias("n_near"), F.when(best.isNotNull(), F.struct(best["less"].alias("less"), best["word"].alias("word"))).alias("best"))

    return groups.select(F.inline(F.transform("all", found))).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")).where("n_near > 0")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form that its chain of ``form`` reaches; each pass doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = written(reached.join(small_side(ahead), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def variant_groups(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` of every word of ``words`` (``word``, and ``n`` for how often a row counts).

    Words count that have at least ``least_letters`` code points and occur ``least_count`` times.  ``form`` is the most frequent
    word one edit away if it occurs at least ``ratio`` times as often, else null; ``root`` follows forms to their end and is
    the word itself without one.  Null words are passed over, other columns play no part, and an empty table gives an empty one.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or chains of forms could lead back to their start")
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counted.where(F.col("n") >= least_count), "words")
    takes = -F.col("best.less") >= F.col("n") * ratio
    near = written(counts.join(near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(takes, F.col("best.word")).alias("form"), F.when(takes, -F.col("best.less")).alias("form_n")
    ), "near-words")
    roots = _roots(near.where("form IS NOT NULL"))
    return near.join(small_side(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

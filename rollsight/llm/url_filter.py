"""Allow and block rules for URLs, held in a cascade of Bloom filters.

Level one holds the listed rules.  Over all keys that the corpus can ask for, it wrongly accepts a
few; level two holds exactly those, level three the rules that level two wrongly accepts, and so
on until no error is left.  For every key of the corpus the cascade then answers exactly, from a
few bits for each rule, and URLs are judged in one pass without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollsight.llm.tables import small_side, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST_RULES = 1_000_000
# Smaller filters would save nothing, but err more often, and every level costs a pass over the keys.
LEAST_BITS, MOST_PROBES = 1 << 16, 16


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter: ``bits`` bits in 64-bit words, probed ``probes`` times for each key."""

    words: tuple[int, ...]
    bits: int
    probes: int
    seed: int

    def accepts(self, key: Column) -> Column:
        words = F.split(F.lit(" ".join(map(str, self.words))), " ").cast("array<bigint>")
        return F.forall(_places(key, self.bits, self.probes, self.seed), lambda place: F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1)


def _places(key: Column, bits: int, probes: int, seed: int) -> Column:
    """The bits that stand for a key."""
    h = F.xxhash64(key, F.lit(seed))
    first, step = h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32)
    return F.array(*[(first + step * i) % bits for i in range(probes)])


def _level(keys: DataFrame, count: int, others: int, seed: int) -> BloomLevel:
    """A filter over ``keys`` sized so that at most about as many of ``others`` keys are wrongly accepted."""
    probes = max(1, round(math.log2(max(2.0, 1.4 * others / count))))
    bits = max(LEAST_BITS, 64 * math.ceil((count * probes * 1.45 + 1) / 64))
    probes = max(1, min(MOST_PROBES, int(bits / count / 1.45)))
    place = F.explode(_places(F.col("key"), bits, probes, seed))
    found = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))).alias("set"))
    words = [0] * (bits // 64)
    for row in found.collect():  # at most a few words for each rule
        words[row["word"]] = row["set"]
    return BloomLevel(tuple(words), bits, probes, seed)


class FilterCascade:
    """Exact membership in ``listed`` for every key that is in ``listed`` or ``others``."""

    def __init__(self, listed: DataFrame, others: DataFrame, n_others: int):
        self.levels: list[BloomLevel] = []
        inside, outside, n_outside = listed, others, n_others
        while count := inside.count():
            level = _level(inside, count, max(1, n_outside), len(self.levels))
            self.levels.append(level)
            wrong = outside.where(level.accepts(F.col("key"))).distinct()
            if len(self.levels) == 1:
                wrong = wrong.join(small_side(listed), "key", "left_anti")
            inside, outside, n_outside = written(wrong, "url-filter-level"), inside, count

    def contains(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.accepts(key) & ~answer
        return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _matchable(shapes: dict[int, list[int]]) -> Column:
    """Every key that rules of these shapes could match in ``host`` and ``path``.

    ``shapes`` has the path lengths of rules by the number of labels in their host.  Labels make one expression each, lengths are data.
    """
    labels = F.size(F.split("host", "[.]"))
    keys = []
    for n, lengths in sorted(shapes.items()):
        host = F.substring_index("host", ".", -n)
        fitting = F.filter(F.split(F.lit(" ".join(map(str, sorted(lengths)))), " ").cast("array<int>"), lambda size: size <= F.length("path"))
        keys.append(F.when(labels >= n, F.transform(fitting, lambda size: F.concat(host, F.substr("path", F.lit(1), size)))).otherwise(F.array().cast("array<string>")))
    return F.concat(*keys)


def filter_urls(pages: DataFrame, rules: DataFrame, most_rules: int = MOST_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each ``url``.

    ``rules`` has ``rule`` (host, then path from its first ``/``) and ``verdict``.  A rule fits its host and
    all subdomains if the URL's path starts with the rule's; the longest fitting rule decides.  A URL
    that no rule fits is not listed and gets ``allow``.  Repeated rules count once (``block`` wins),
    null rules are ignored, and result columns that are already there are replaced.

    Tasks hold the filters of at most about ``most_rules`` rules at once.  Longer lists are split, and each part judges all URLs in turn.
    """
    listed = written(
        rules.where("rule is not null").groupBy(F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER).alias("host"), F.regexp_extract("rule", "(?s)^[^/]*(.*)", 1).alias("path"))
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
        .select(F.concat("host", "path").alias("key"), F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("length"), "blocks"),
        "url-rules",
    )
    parts = math.ceil(listed.count() / most_rules)
    host, path = url_parts(F.col("url"))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path, "rule": F.lit(None).cast("struct<size:int,key:string,blocks:boolean>")})
    for part in range(parts):
        if part:
            judged = written(judged, "judged-urls")
        judged = _judge(judged, listed.where(F.pmod(F.xxhash64("key", F.lit("part")), F.lit(parts)) == part))
    return judged.withColumn("verdict", F.when(F.col("rule.blocks"), "block").otherwise("allow")).withColumn("rule", F.col("rule.key"))


def _judge(judged: DataFrame, listed: DataFrame) -> DataFrame:
    """``judged`` with the longest fitting rule of ``listed`` in ``rule``, where it is longer than the one there."""
    shapes: dict[int, list[int]] = {}
    for row in listed.select("labels", "length").distinct().collect():  # as many as rules have different lengths
        shapes.setdefault(row["labels"], []).append(row["length"])
    if not shapes:
        return judged
    keys = _matchable(shapes)
    universe = judged.select(F.explode(keys).alias("key"))
    known = FilterCascade(listed.select("key"), universe, universe.count())
    blocked = FilterCascade(listed.where("blocks").select("key"), listed.where("not blocks").select("key"), listed.count())
    longest = F.array_max(F.transform(F.filter(keys, known.contains), lambda key: F.struct(F.length(key).alias("size"), key.alias("key"))))
    # A column of its own, so that the search is done once and not for every use of its result.
    judged = judged.withColumn("verdict", longest)
    found = F.struct("verdict.size", "verdict.key", blocked.contains(F.col("verdict.key")).alias("blocks"))
    return judged.withColumn("rule", F.greatest("rule", F.when(F.col("verdict").isNotNull(), found))).drop("verdict")

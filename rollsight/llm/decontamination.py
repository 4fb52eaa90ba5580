"""Benchmark passages inside documents, found with a few edits by the pigeonhole principle.

An item that may differ in k characters is cut into k + 1 pieces.  Wherever the item occurs with at
most k edits, one piece is left untouched, so exact hits of the pieces (one automaton for all of
them) name every place worth a look.  Each such place is verified with Myers' bit-parallel
edit distance.
"""

from collections.abc import Iterator as Rows
from dataclasses import dataclass
from typing import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollsight.llm.tables import written

ERRORS = 0.08
LEAST_CHARS = 30
CHARS_AT_ONCE = 2_000_000
MATCH = "array<struct<item_id: long, distance: int, begins: int, ends: int>>"


def plain(text: str) -> str:
    """Lower case, with single blanks for white space."""
    return " ".join(text.lower().split())


@dataclass(frozen=True)
class Item:
    """A benchmark text and the number of edits it may have."""

    item_id: int
    text: str
    budget: int

    def pieces(self) -> Rows[tuple[int, str]]:
        """``budget + 1`` pieces of nearly equal length, with their offsets."""
        cuts = [i * len(self.text) // (self.budget + 1) for i in range(self.budget + 2)]
        for a, b in zip(cuts, cuts[1:]):
            yield a, self.text[a:b]


def closest(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Fewest edits, at most ``budget``, between ``pattern`` and any part of ``text``, and the end of that part.

    Myers' method: the differences along a column of the distance table are two bit vectors.
    """
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    more, less, edits, best = full, 0, len(pattern), None
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & more) + more) ^ more) | same | less
        up, down = less | (full & ~(diagonal | more)), more & diagonal
        edits += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        more, less = down | (full & ~(diagonal | up)), up & diagonal
        if edits <= budget and (best is None or edits < best[0]):
            best = edits, end
    return best


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether a part of a text neither begins nor ends inside a word."""
    return not (text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum())


class PassageFinder:
    """All pieces of some items in one automaton."""

    def __init__(self, items: list[Item]):
        self.items = items
        owners: dict[str, list[tuple[int, int]]] = {}
        for n, item in enumerate(items):
            for offset, piece in item.pieces():
                owners.setdefault(piece, []).append((n, offset + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, where in owners.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def find(self, raw: str | None) -> list[tuple[int, int, int, int]]:
        """Each item that the text holds: id, edits, begin and end in the plain text, at its first confirmed place."""
        text, found, seen = plain(raw or ""), {}, set()
        if not text:
            return []
        for last, where in self.automaton.iter(text):
            for n, upto in where:
                start = last + 1 - upto
                if n in found or (n, start) in seen:
                    continue
                seen.add((n, start))
                item = self.items[n]
                if text.startswith(item.text, max(0, start)) and (len(item.text) >= LEAST_CHARS or _whole_words(text, start, start + len(item.text))):
                    found[n] = (item.item_id, 0, start, start + len(item.text))
                elif item.budget:
                    begin = max(0, start - item.budget)
                    if hit := closest(item.text, text[begin : start + len(item.text) + 2 * item.budget], item.budget):
                        found[n] = (item.item_id, hit[0], max(0, begin + hit[1] - len(item.text)), begin + hit[1])
        return list(found.values())


def item_blocks(benchmark: DataFrame, errors: float = ERRORS, least: int = LEAST_CHARS, most: int = CHARS_AT_ONCE) -> Rows[list[Item]]:
    """The benchmark's different texts in blocks of at most ``most`` characters (or one longer item)."""
    block, size = [], 0
    texts = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    for r in texts.orderBy("item_id", "text").toLocalIterator():
        text = plain(r["text"])
        if len(text) < max(1, least):
            continue
        if block and size + len(text) > most:
            yield block
            block, size = [], 0
        block.append(Item(r["item_id"], text, int(errors * len(text)) if len(text) >= LEAST_CHARS else 0))
        size += len(text)
    if block:
        yield block


def passages(text: Column, items: list[Item]) -> Column:
    """Items of one block that ``text`` holds, as an array of structs."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = PassageFinder(items)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("begins", pa.int32()), ("ends", pa.int32())]))
        names = ("item_id", "distance", "begins", "ends")
        for batch in batches:
            yield pa.array([[dict(zip(names, m)) for m in finder.find(t.as_py())] for t in batch], kind)

    return F.arrow_udf(find, MATCH)(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS, least: int = LEAST_CHARS) -> DataFrame:
    """One row for each document row and benchmark item it holds: ``doc_id``, ``item_id``, ``distance``, ``begins``, ``ends``.

    ``benchmark`` has ``item_id`` and ``text``.  Case and white space do not count; up to ``errors`` times an item's length
    may be edited.  Null items and those with fewer than ``least`` characters match nothing.  With a lower ``least``, items under
    ``LEAST_CHARS`` count too, but only unedited and as whole words, because so little text also turns up by chance.  Equal items count once, under the smallest id.  Null and empty texts hold nothing.
    """
    found = None
    for items in item_blocks(benchmark, errors, least):
        part = docs.select("doc_id", F.explode(passages(F.col("text"), items)).alias("m")).select("doc_id", "m.*")
        found = part if found is None else found.union(part)
    if found is None:
        return docs.select("doc_id", F.explode(F.lit(None).cast(MATCH)).alias("m")).select("doc_id", "m.*")
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS, least: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item (see :func:`contaminated`)."""
    clean = None
    for items in item_blocks(benchmark, errors, least):
        clean = (docs if clean is None else written(clean, "clean-documents")).where(F.size(passages(F.col("text"), items)) == 0)
    return docs if clean is None else clean

"""Personal data in texts: email and IP addresses, payment cards and phone numbers.

Patterns find what is written correctly.  A skip-chain conditional random field then labels the other words with
digits or an ``@``.  Its potentials join neighbouring words and, across any distance within a text, words that are
equal or one character apart, so a card number with a slip, or the last part of a phone number on its own, takes
the label of its correct mention elsewhere.  Labels that patterns give are fixed; loopy message passing spreads them to the rest.

The field is fitted to texts without any labels by hand: words that match a pattern have its label, others have none, and
copies of all of them, half with one character changed, must get the label of their original.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollsight.llm.tables import bounded_sample
from rollsight.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # label 0: no personal data
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 1_000, 20_000
PASSES, STEPS = 10, 120
SPANS = "array<struct<kind:string,start:int,end:int,matched:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind keeps long runs of digits linear and changes no match: a match never ends inside such a run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)\S*?[0-9@]\S*")
_NO_DIGIT, _NOT_IN_FORM = re.compile("[^0-9]+"), re.compile("[^a-z0-9@]+")
_EDGES = "\"'`.,;:!?()[]{}<>*#$%&|"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def matched_spans(text: str) -> list[tuple[int, int, int]]:
    """``start``, number of the kind in ``KINDS`` and ``end`` of everything that fits a pattern and its check, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m.group().split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(_NO_DIGIT.sub("", m.group()))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m.group())) <= 15]
    return sorted(found)


def _features(word: str) -> list[bool]:
    digits = _NO_DIGIT.sub("", word)
    n, dots = len(digits), word.count(".")
    sizes = [n == 0, n < 4, n < 7, n < 10, n < 14, n < 20, True]
    return [True, *[i == sizes.index(True) for i in range(7)], "@" in word, dots == 3, dots > 0, "-" in word, word.startswith("+"), any(map(str.isalpha, word)), _is_card(digits), dots == 3 and n + 3 == len(word)]


N_FEATURES = len(_features(""))


class Field:
    """Words of several texts as one graph: features, fixed labels (-1: open) and links between words."""

    NEXT, BEFORE, EQUAL, SIMILAR = range(4)

    def __init__(self) -> None:
        self.features: list[list[bool]] = []
        self.fixed: list[int] = []
        self.links: list[tuple[int, int, int]] = []

    def add(self, word: str, label: int) -> int:
        self.features.append(_features(word))
        self.fixed.append(label)
        return len(self.fixed) - 1

    def link(self, a: int, b: int, kind: int) -> None:
        """Both directions of a link lie side by side."""
        self.links += [(a, b, kind), (b, a, self.BEFORE if kind == self.NEXT else kind)]

    def link_alike(self, words: list[tuple[int, str]]) -> None:
        """Link words of one text that are equal, or one character apart, each to the last one like it.

        Links run from one occurrence to the next, so a word that fills a text has as many links as occurrences.
        Words under 6 letters and digits are too common to be linked; one-character changes count in words of 8 to 64.
        """
        last: dict = {}
        firsts = []
        for node, word in words:
            form = _NOT_IN_FORM.sub("", word.lower())
            if len(form) < 6:
                continue
            if form in last:
                self.link(last[form], node, self.EQUAL)
            else:
                firsts.append((node, form))
            last[form] = node
        around: dict = {}
        for node, form in firsts:
            for i in range(len(form) if 8 <= len(form) <= 64 else 0):
                shorter = form[:i] + form[i + 1 :]
                if shorter in last and (not i or form[i] != form[i - 1]):
                    self.link(last[shorter], node, self.SIMILAR)
                key = (i, shorter)
                if key in around:
                    self.link(around[key], node, self.SIMILAR)
                around[key] = node

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array(self.features, np.float64).reshape(-1, N_FEATURES), np.array(self.fixed, np.int64), np.array(self.links, np.int64).reshape(-1, 3)


@dataclass(frozen=True)
class Model:
    """Weights of the features (feature, label) and of the links (kind, label, label)."""

    words: np.ndarray
    links: np.ndarray


def _normal(logs: np.ndarray, axes: int | tuple[int, ...]) -> np.ndarray:
    p = np.exp(logs - logs.max(axes, keepdims=True))
    return p / p.sum(axes, keepdims=True)


def pass_messages(model: Model, features: np.ndarray, fixed: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label of each word, and of each pair of labels of each link, after ``PASSES`` rounds of messages."""
    own = features @ model.words
    own = np.where((fixed[:, None] >= 0) & (fixed[:, None] != np.arange(LABELS)), -50.0, own)
    source, target, kind = links.T
    back = np.arange(len(links)) ^ 1
    factor = np.exp(model.links)[kind]
    logs = np.zeros((len(links), LABELS))
    for last in range(PASSES + 1):
        total = own + np.stack([np.bincount(target, logs[:, label], len(own)) for label in range(LABELS)], 1)
        rest = total[source] - logs[back]
        if last == PASSES:
            break
        sent = np.einsum("es,est->et", _normal(rest, 1), factor)
        logs = 0.5 * logs + 0.5 * np.log(sent / sent.sum(1, keepdims=True))
    return _normal(total, 1), _normal(rest[:, :, None] + model.links[kind] + rest[back][:, None, :], (1, 2))


def _slipped(word: str, rng: random.Random) -> str:
    at = rng.choice([i for i, c in enumerate(word) if c.isalnum()] or [0])
    return word[:at] + rng.choice("0123456789" if word[at].isdigit() else "abcdefghijklmnopqrstuvwxyz") + word[at + 1 :]


def _words(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``start``, ``end`` and fixed label (-1: none) of every word with a digit or ``@``, without punctuation around it."""
    by_kind = [([s for s, k, _ in spans if k == kind], [e for _, k, e in spans if k == kind]) for kind in range(len(KINDS))]
    found = []
    for m in _WORD.finditer(text):
        start = m.end() - len(m.group().lstrip(_EDGES))
        end = max(start, m.start() + len(m.group().rstrip(_EDGES)))
        last = [bisect_left(starts, end) for starts, _ in by_kind]
        label = next((kind + 1 for kind, i in enumerate(last) if i and by_kind[kind][1][i - 1] > start), -1)
        found.append((start, end, label))
    return found


def _add_text(field: Field, text: str, words: list[tuple[int, int, int]], labels: list[int]) -> list[int]:
    nodes = [field.add(text[start:end], label) for (start, end, _), label in zip(words, labels)]
    for i in range(1, len(words)):
        if words[i][0] - words[i - 1][1] <= 3 and not any(map(str.isalnum, text[words[i - 1][1] : words[i][0]])):
            field.link(nodes[i - 1], nodes[i], Field.NEXT)
    return nodes


def fit(docs: DataFrame, text: str = "text", texts: int = SAMPLE_TEXTS) -> Model:
    """Fit the field to about ``texts`` different texts that hold a digit or ``@`` and at most ``SAMPLE_CHARACTERS`` characters."""
    usable = docs.where(F.col(text).rlike("[0-9@]") & (F.char_length(text) <= SAMPLE_CHARACTERS)).select(F.lit(1).alias("part"), F.col(text).alias("text"))
    return fit_texts(sorted(r["text"] for r in bounded_sample(usable, "part", "text", texts).collect()))


def fit_texts(texts: list[str]) -> Model:
    """Fit to given texts: gradient steps on the likelihood of the open labels, expectations taken from message passing."""
    rng, field, truth = random.Random(7), Field(), []
    for text in texts:
        words = _words(text, matched_spans(text))
        nodes = _add_text(field, text, words, [label for *_, label in words])
        alike = [(node, text[start:end]) for node, (start, end, _) in zip(nodes, words)]
        copies = [_slipped(word, rng) if rng.random() < 0.5 else word for _, word in alike]
        alike += [(field.add(word, -1), word) for word in copies]
        field.link_alike(alike)
        truth += 2 * [max(label, 0) for *_, label in words]
    features, fixed, links = field.arrays()
    model = Model(np.zeros((N_FEATURES, LABELS)), np.zeros((4, LABELS, LABELS)))
    if not len(fixed):
        return model
    truth, kind = np.array(truth), links[:, 2]
    given = np.eye(LABELS)[truth]
    pairs = given[links[:, 0]][:, :, None] * given[links[:, 1]][:, None, :]
    mean, square = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, STEPS + 1):
        labels, together = pass_messages(model, features, fixed, links)
        gap = np.zeros_like(model.links)
        np.add.at(gap, kind, pairs - together)
        gap = (gap + gap[[Field.BEFORE, Field.NEXT, Field.EQUAL, Field.SIMILAR]].transpose(0, 2, 1)) / 2
        weights = []
        for i, (old, slope) in enumerate(((model.words, features.T @ (given - labels)), (model.links, gap))):
            slope = slope / len(fixed) - 1e-4 * old
            mean[i], square[i] = 0.9 * mean[i] + 0.1 * slope, 0.99 * square[i] + 0.01 * slope**2
            weights.append(old + 0.2 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8))
        model = Model(*weights)
    return model


def spans_of(texts: list[str], model: Model) -> list[list[dict]]:
    """All spans of each text in order; those that no pattern matched come from the field, which judges every text."""
    field, parts = Field(), []
    for text in texts:
        spans = matched_spans(text)
        words = _words(text, spans)
        nodes = _add_text(field, text, words, [label for *_, label in words])
        field.link_alike([(node, text[start:end]) for node, (start, end, _) in zip(nodes, words)])
        parts.append((spans, words, nodes))
    features, fixed, links = field.arrays()
    labels = pass_messages(model, features, fixed, links)[0].argmax(1) if len(fixed) else np.zeros(0, int)
    following = {(a, b) for a, b, kind in field.links if kind == Field.NEXT}
    out = []
    for text, (spans, words, nodes) in zip(texts, parts):
        added: list[list[int]] = []
        for i, (start, end, label) in enumerate(words):
            kind = int(labels[nodes[i]]) - 1
            if label >= 0 or kind < 0:
                continue
            joined = i and added and added[-1][1:] == [kind, words[i - 1][1]] and (nodes[i - 1], nodes[i]) in following
            if joined:
                added[-1][2] = end
            else:
                added.append([start, kind, end])
        rows = [(*s, True) for s in spans] + [(*s, False) for s in added]
        out.append([{"kind": KINDS[kind], "start": start, "end": end, "matched": matched} for start, kind, end, matched in sorted(rows)])
    return out


def find_personal_data(text: Column, model: Model) -> Column:
    """Array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``matched`` for each whole text, in order.

    ``matched`` tells spans found by a pattern from those that the field added.  Spans of different kinds may overlap if
    both matched.  Null and empty texts have none.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, part in chunks(texts):
                rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(part, "[0-9@]"), False).to_numpy(zero_copy_only=False))
                for row, spans in zip(rows, spans_of(part.take(pa.array(rows)).to_pylist(), model)):
                    found[first + row] = spans
            yield pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("matched", pa.bool_())])))

    return F.arrow_udf(find, SPANS)(F.coalesce(text, F.lit("")))

"""Language identification by the nearest of several centroids for each language.

A text is a vector of byte-trigram weights (damped counts times inverse document frequency, length
one).  Each language has a few centroids, found by clustering a bounded sample of its labelled
texts, so that registers of one language need not share a centre.  A text gets the language of
the centroid with the largest cosine, and is marked as rejected if it lies farther from that
centroid than nearly all texts the centroid was made from.
"""

from collections.abc import Iterator as Rows
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollsight.llm.tables import bounded_sample, written
from rollsight.llm.words import chunks

DIMENSIONS = 4096
# Texts whose vectors are in memory at once, however short they are.
TEXTS = 1000
UNKNOWN = "und"

_LETTERS = np.arange(256, dtype=np.int64)
_LETTERS[ord("A") : ord("Z") + 1] += 32
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed trigrams of letters, one row per text; white space, digits and signs only part words."""
    raw = [t or b"" for t in texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).to_pylist()]
    codes = _LETTERS[np.frombuffer(b"  " + b"  ".join(raw) + b"  ", np.uint8)]
    row = np.repeat(np.arange(len(raw)), [len(t) + 2 for t in raw])
    middle = codes[1:-1]
    code = (codes[:-2] << 16) | (middle << 8) | codes[2:]
    spot = ((code * 0x9E3779B1) >> 15) % DIMENSIONS
    used = middle != 32
    return np.bincount(row[used] * DIMENSIONS + spot[used], minlength=len(raw) * DIMENSIONS).reshape(len(raw), DIMENSIONS)


def _unit(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, length, out=np.zeros_like(x), where=length > 0)


def vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one."""
    return _unit((np.log1p(trigram_counts(texts)) * idf).astype(np.float32))


@dataclass
class Centroids:
    """Trained model: one row for each centroid."""

    idf: np.ndarray
    langs: list[str]
    centres: np.ndarray
    floors: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index and cosine of each text's nearest centroid."""
        cosine = vectors(texts, self.idf) @ self.centres.T
        best = cosine.argmax(axis=1)
        return best, cosine[np.arange(len(best)), best]


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; starts from texts that lie far apart."""
    picks = [0]
    for _ in range(min(k, len(x)) - 1):
        picks.append(int((x @ x[picks].T).max(axis=1).argmin()))
    centres = x[picks]
    for _ in range(rounds):
        part = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([x[part == i].sum(axis=0) if (part == i).any() else centres[i] for i in range(len(centres))]))
    return centres, (x @ centres.T).max(axis=1)


def fit(docs: DataFrame, per_language: int = 1000, clusters: int = 4, slack: float = 0.5) -> Centroids:
    """Learn centroids from ``text`` and ``lang``; rows where either is null teach nothing.

    About ``per_language`` texts of each language are used, chosen by a hash of the text.  A centroid's floor is
    ``slack`` times the cosine that 99.9 % of its language's sample reach.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sample = written(bounded_sample(labelled, "lang", "text", per_language), "language-sample")

    def frequencies(batches: Rows[pa.RecordBatch]) -> Rows[pa.RecordBatch]:
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for _, part in chunks(batch.column("text"), rows=TEXTS):
                seen += (trigram_counts(part) > 0).sum(axis=0)
                n += len(part)
        yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()]), pa.array([n], pa.int64())], ["seen", "n"])

    parts = sample.select("text").mapInArrow(frequencies, "seen binary, n long").collect()
    seen = sum((np.frombuffer(r["seen"], np.int64) for r in parts), np.zeros(DIMENSIONS, np.int64))
    idf = np.log((1 + sum(r["n"] for r in parts)) / (1 + seen)) + 0.1

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        x = np.concatenate([vectors(part, idf) for _, part in chunks(pa.array(group["text"].sort_values(), pa.string()), rows=TEXTS)])
        found, cosine = _cluster(x, clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.astype(np.float32).tobytes() for c in found], "floor": float(np.quantile(cosine, 0.001)) * slack})

    rows = sorted(sample.groupBy("lang").applyInPandas(centres, "lang string, centre binary, floor double").collect())
    matrix = np.stack([np.frombuffer(r["centre"], np.float32) for r in rows]) if rows else np.zeros((0, DIMENSIONS), np.float32)
    return Centroids(idf, [r["lang"] for r in rows], matrix, np.array([r["floor"] for r in rows]))


def predict(text: Column, model: Centroids) -> Column:
    """Struct of ``lang``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Null texts, texts without a letter, and all texts if nothing was learned get ``und``, 0 and true.
    """
    if not model.langs:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.langs, dtype=object)
        for texts in batches:
            found = [model.nearest(part) for _, part in chunks(texts, rows=TEXTS)] or [(np.zeros(0, int), np.zeros(0))]
            best, score = (np.concatenate(x) for x in zip(*found))
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1), pa.float64()), pa.array(score < model.floors[best])], ["lang", "score", "rejected"])

    found = F.arrow_udf(judge, "lang string, score double, rejected boolean")(text)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(lettered, found).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")))

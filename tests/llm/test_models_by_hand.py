"""Word model, language vectors and source targets against plain loops, on made-up texts with odd rows."""

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollsight.llm import language_id, mixing, quality

DOCS = "doc_id long, text string, lang string, source string, size string, perplexity string"


def words(rng: random.Random, n: int) -> str:
    return " ".join(f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(n))


class KneserNey:
    """Interpolated modified Kneser-Ney trigrams, straight from the definition."""

    def __init__(self, texts: list[str]):
        self.trigrams = Counter(gram for text in texts for gram in self.grams(text))
        self.pairs = Counter((b, w) for _, b, w in self.trigrams)
        self.words = Counter(w for _, w in self.pairs)

    @staticmethod
    def grams(text: str) -> list[tuple]:
        tokens = ["<s>", "<s>", *text.lower().split(), "<s>"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    @staticmethod
    def spread(counts: Counter, context) -> tuple[int, float, dict]:
        """Sum of the counts in a context, what discounts free there, and each count after its discount."""
        seen = [max(1, sum(n == i for n in counts.values())) for i in range(1, 5)]
        rate = seen[0] / (seen[0] + 2 * seen[1])
        off = [min(i - 0.1, max(0.1, i - (i + 1) * rate * seen[i] / seen[i - 1])) for i in (1, 2, 3)]
        inside = {g: n for g, n in counts.items() if context is None or g[:-1] == context}
        left = {g: n - off[min(n, 3) - 1] for g, n in inside.items()}
        return sum(inside.values()), sum(inside.values()) - sum(left.values()), left

    def chance(self, second: str, before: str, word: str) -> float:
        total, free, left = self.spread(self.words, None)
        p = left.get(word, 0) / total + free / total / (len(self.words) + 1)
        for counts, gram in ((self.pairs, (before, word)), (self.trigrams, (second, before, word))):
            total, free, left = self.spread(counts, gram[:-1])
            p = left.get(gram, 0) / total + free / total * p if total else p
        return p

    def perplexity(self, text: str) -> float:
        grams = self.grams(text)
        return 10 ** (-sum(math.log10(self.chance(*g)) for g in grams) / len(grams))


def test_perplexity_follows_the_definition(spark):
    rng = random.Random(21)
    train = [words(rng, rng.randint(1, 25)) for _ in range(60)]
    texts = [train[0], train[0], words(rng, 12), words(rng, 30).upper(), "never seen", "w1 never w2", "w3", words(rng, 150)]
    plain = KneserNey(train)
    sent = spark.sparkContext.broadcast(quality.fit(spark.createDataFrame([(t,) for t in train], "text string")))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", " \n"])], "i int, text string")
    found = {r["i"]: r["p"] for r in rows.select("i", quality.perplexity(F.col("text"), sent).alias("p")).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx([plain.perplexity(t) for t in texts], rel=5e-3)
    assert {found[i] for i in range(len(texts), len(texts) + 3)} == {None}


def test_all_trusted_texts_train_the_model_and_set_the_limits(spark):
    """More texts than a bounded sample of some thousand would take, against the definition."""
    rng = random.Random(24)
    texts = sorted({words(rng, rng.randint(3, 9)) for _ in range(9_000)})
    trusted = spark.createDataFrame([(t, "a") for t in texts], "text string, lang string")
    fold = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(2)).alias("fold")
    plain = KneserNey([r["text"] for r in trusted.select("text", fold).where("fold = 0").collect()])
    asked = [*texts[:20], "never seen", "w1 never w2", words(rng, 150), texts[0]]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate([*asked, None, ""])], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["perplexity"] for r in quality.judge_quality(docs, trusted).collect()}
    assert [found[i] for i in range(len(asked))] == pytest.approx([plain.perplexity(t) for t in asked], rel=1e-4)
    assert found[len(asked)] is None and found[len(asked) + 1] is None


def test_quality_of_repeated_very_long_and_no_rows(spark):
    rng = random.Random(22)
    trusted = spark.createDataFrame([(words(rng, 30), "a") for _ in range(100)], "text string, lang string")
    long = words(rng, 200_000)
    docs = spark.createDataFrame([(1, long, "a", None, "own", "old"), (1, long, "a", None, "own", "old"), (2, None, None, None, None, None)], DOCS)
    rows = quality.judge_quality(docs, trusted).collect()
    assert sorted((r["doc_id"], r["good"], r["size"]) for r in rows if r["doc_id"] == 1) == [(1, True, "own")] * 2 and len(rows) == 3
    assert quality.judge_quality(docs.limit(0), trusted).count() == 0


def test_judging_gives_back_the_disk_of_its_shuffles(spark):
    """Tokens take more room than the texts, so their shuffles must not stay until the session ends."""
    rng = random.Random(25)
    texts = [words(rng, 300) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> dict[str, int]:
        return {f: os.path.getsize(f) for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f and os.path.exists(f)}

    before, wait_until = shuffled(), time.monotonic() + 20
    judged = quality.judge_quality(docs, docs.limit(200))
    while (left := sum(n for f, n in shuffled().items() if f not in before)) > 50_000 and time.monotonic() < wait_until:
        time.sleep(0.5)
    assert left <= 50_000 < sum(map(len, texts)) / 5
    assert judged.where("good").count() == judged.where("good").count() >= 390


def test_language_scores_are_cosines_of_plain_trigram_vectors(spark):
    rng = random.Random(23)
    sound = {"aa": "tro kli sna ger", "bb": "moa lua nei oia"}
    speak = lambda lang, n: " ".join(rng.choice(sound[lang].split()) + rng.choice(sound[lang].split()) for _ in range(n))
    rows = [(i, speak(lang, 20), lang, None, None, None) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language_id.fit(spark.createDataFrame(rows, DOCS), clusters=2)

    def vector(text: str) -> np.ndarray:
        seen = defaultdict(int)
        raw = [c if chr(c).isalpha() or c > 127 else 32 for c in b"  " + text.encode() + b"  "]
        raw = [c + 32 if 65 <= c <= 90 else c for c in raw]
        for a, b, c in zip(raw, raw[1:], raw[2:]):
            if b != 32:
                seen[((a << 16 | b << 8 | c) * 0x9E3779B1 >> 15) % language_id.DIMENSIONS] += 1
        x = np.zeros(language_id.DIMENSIONS)
        for spot, n in seen.items():
            x[spot] = math.log1p(n) * model.idf[spot]
        return x / np.linalg.norm(x)

    texts = [speak("aa", 5), speak("bb", 9).upper(), speak("aa", 3) + " 12, " + speak("bb", 3), "x", speak("bb", 100_000), "tro", "tro"]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    for r in docs.select("doc_id", language_id.predict(F.col("text"), model).alias("p")).collect():
        cosine = model.centres @ vector(texts[r["doc_id"]])
        assert r["p"]["score"] == pytest.approx(float(np.clip(cosine.max(), 0, 1)), abs=1e-5)
        assert cosine.max() < 1e-6 or r["p"]["lang"] == model.langs[int(cosine.argmax())]
    assert docs.limit(0).select(language_id.predict(F.col("text"), model)).count() == 0


def test_short_texts_are_judged_in_small_groups(spark):
    texts = pa.array(["tro"] * 2500 + [None, "x" * 5_000_000, "y"])
    parts = list(language_id.chunks(texts, rows=language_id.TEXTS))
    assert [first for first, _ in parts] == [0, 1000, 2000, 2501, 2502] and sum(len(p) for _, p in parts) == len(texts)


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_sharing_out_the_excess_by_hand(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice((1, 20, 400, 3000)) for name in ["b", "B", "é", "a", "", None][: 4 + seed]}
    rows = [(i, " ".join(["w"] * n), None, name, "own", None) for i, (name, n) in enumerate(sizes.items())]
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, want = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        for s in full or open_:
            want[s] = 2 * sizes[s] if full else share[s]
            left -= want[s] if full else 0
        open_ = open_ - full if full else set()
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(want)
    assert mixing.mix_sources(spark.createDataFrame(rows, DOCS).limit(0)).count() == 0

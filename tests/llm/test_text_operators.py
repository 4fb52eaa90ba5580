"""Corpus operators against brute force, exact answers and held-out accuracy, on small made-up texts."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollsight.llm import bloom_lm, decontamination, language_id, mixing, near_duplicates, quality, token_counts
from rollsight.llm.tables import bounded_sample

DOCS = "doc_id long, text string, lang string, source string, class string"


def prose(rng: random.Random, words: int, syllables: str = "ba be bi do du ka ke ko la lu ma mi") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.choice((1, 1, 2)))) for _ in range(words))


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def brute_components(rows: list[tuple], width: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, width) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "  \n", "one", "ONE", "one two", "x" * 5000]
    for _ in range(12):
        base = prose(rng, 120).split()
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.choice((0, 1, 2, 12))):
                copy[rng.randrange(len(copy))] = prose(rng, 1) + "x"
            texts.append(" ".join(copy).upper())
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], DOCS)
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == brute_components(rows, 3, 85)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(shingles(t, 3)) for i, t in rows}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_removing_near_duplicates_keeps_one_row_of_each_group(spark):
    text = prose(random.Random(2), 50)
    docs = spark.createDataFrame([(5, text, "a", "s", "x"), (5, text, "a", "s", "x"), (None, text, "a", "s", "x"), (7, text + " end", "a", "s", "y"), (None, "else", None, None, None)], DOCS)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["class"] or "") for r in kept.collect()) == [(0, ""), (5, "x")]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    """Fewest edits between ``a`` and any part of ``b``, by the full distance table."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (12, 40))
        want, budget = edits(a, b), rng.randint(0, 6)
        found = decontamination.closest(a, b, budget)
        assert (found and found[0]) == (want if want <= budget else None)


def test_benchmark_items_are_found_with_edits_and_clean_texts_stay(spark):
    rng = random.Random(4)
    item, other = prose(rng, 40), prose(rng, 40)
    typo = item[:30] + "zz" + item[32:90] + item[92:]
    texts = [f"{prose(rng, 30)} {item} {prose(rng, 9)}", f"{prose(rng, 5)}\n{typo.upper().replace(' ', '  ')}", prose(rng, 5000), item[: len(item) // 2], None, ""]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "short"), (5, other)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(0, 1): 0, (1, 1): edits(decontamination.plain(item), decontamination.plain(texts[1]))}
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(docs, items).collect()) == [2, 3, 4, 5]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0
    near = spark.createDataFrame([(1, "SHORT, and"), (2, "shorter"), (3, "ashort short"), (4, "short"), (4, "short"), (5, "shart")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.contaminated(near, items, least=1).collect()) == [1, 3, 4, 4]
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == len(texts)


def test_copies_do_not_crowd_other_texts_out_of_samples(spark):
    rng = random.Random(9)
    texts = ["one text"] * 6000 + [prose(rng, 20) for _ in range(400)]
    rows = [(i, t, "a", None, "x") for i, t in enumerate(texts)] + [(10_000 + i, t, "b", None, "x") for i, t in enumerate(texts[-30:])]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    for found, least, most in ((bounded_sample(docs, "lang", "text", 200), 151, 249), (quality.trusted_texts(docs, labels), 401, 401)):
        sample = [(r["lang"], r["text"]) for r in found.collect()]
        assert len(set(sample)) == len(sample)
        assert least <= sum(lang == "a" for lang, _ in sample) <= most
        assert {t for lang, t in sample if lang == "b"} == set(texts[-30:])


def test_quality_limits_part_prose_from_noise(spark):
    rng = random.Random(5)
    good = [prose(rng, 80) for _ in range(240)]
    noise = [" ".join("".join(rng.choice("qxzw#%") for _ in range(5)) for _ in range(80)) for _ in range(20)]
    trusted = spark.createDataFrame([(t, "a") for t in good[:200]], "text string, lang string")
    texts = good[200:] + noise + [None, ""]
    docs = spark.createDataFrame([(i, t, "a" if i % 2 else None, None, "x") for i, t in enumerate(texts)], DOCS)
    judged = {r["doc_id"]: r for r in quality.judge_quality(docs, trusted).collect()}
    assert sum(judged[i]["good"] for i in range(40)) >= 39
    assert not any(judged[i]["good"] for i in range(40, len(texts)))
    free = quality.judge_quality(docs, trusted.limit(0)).where("good").count()
    assert free == 60


def test_model_probabilities_of_all_words_sum_to_one(spark):
    """After any context, seen words and the unknown one share all probability."""
    import numpy as np

    from rollsight.llm.words import hash_words
    import pyarrow as pa

    texts = ["a b c a b d", "b c a", "a b c c", "d a b"]
    model = quality.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = np.concatenate([hash_words(pa.array(["a b c d"]))[0] >> np.uint64(32), [quality.EDGE]])
    a, b = words[:2]
    every = quality.Grams(np.full(5, a), np.full(5, b), words, np.array([0, 5]))
    assert sum(10 ** model.log_probabilities(every)) + 10 ** model.log_probabilities(quality.Grams(words[:1], words[1:2], np.array([7], np.uint64), np.array([0, 1])))[0] == pytest.approx(1, abs=0.01)


def test_base_score_equals_add_one_counts(spark):
    texts = ["a b A", "b c", None, "", "d d d e", "a b A"]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], DOCS).withColumn("learn", F.col("doc_id") < 4)
    tokens = [(t or "").lower().split() + ["<end>"] for t in texts]
    seen = [w for t in tokens[:4] for w in t]
    n, v = len(seen), len(set(seen))
    rows = bloom_lm.score_texts(docs.union(docs.where("doc_id = 5")), F.col("learn")).collect()
    assert len(rows) == 7
    for r in rows:
        mine = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(w in seen for w in mine), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen.count(w) + 1) / (n + v + 1)) for w in mine))


def test_probabilities_of_all_short_texts_sum_to_one_at_most(spark):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(12)]
    likely = [min(rng.randrange(12), rng.randrange(12)) for _ in range(900)]
    learned = [" ".join(vocabulary[i] for i in likely[n : n + rng.choice((1, 1, 2))]) for n in range(0, 900, 2)]
    every = ["", *vocabulary, *(f"{a} {b}" for a in vocabulary for b in vocabulary)]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(every + learned)], DOCS)
    for head_words in (1_000_000, 0):
        scores = bloom_lm.score_texts(docs, F.col("doc_id") >= len(every), head_words=head_words).where("held_out").select("score").collect()
        assert len(scores) == len(every) and 0.1 < sum(10 ** r["score"] for r in scores) <= 1


def test_unseen_words_get_no_share_from_pairs(spark):
    rng = random.Random(10)
    texts = [prose(rng, 400) for _ in range(50)] + [" ".join(f"new{i}" for i in range(2000))]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], DOCS)
    found = bloom_lm.score_texts(docs, F.col("doc_id") < 50).where("doc_id = 50").first()
    total = found["train_tokens"] + len({w for t in texts[:50] for w in t.split()}) + 2
    assert found["score"] == pytest.approx(2001 * math.log10(0.7 / total), abs=15)


def test_token_counts_equal_the_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    texts = [None, "", " \n\t", "Hello, WORLD's don't 123 4,5", "été ÉTÉ İstanbul ß", "<|endoftext|> a <|startoftext|>b", "日本語 🙂🙂", "a\u00a0b\u2028c\x1cd\u200be", prose(random.Random(6), 20_000)]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], DOCS)
    for r in token_counts.count_tokens(docs, file).collect():
        t = texts[r["doc_id"]] or ""
        want = len(plain.encode(t, add_special_tokens=False).ids)
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (want, len(t.encode()), want > 2048)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(7)
    sounds = {"aa": "tro kli sna ger", "bb": "moa lua nei oia"}
    rows = [(i, prose(rng, 40, sounds[lang]), lang, None, "x") for i, lang in enumerate(["aa", "bb"] * 100)]
    model = language_id.fit(spark.createDataFrame(rows[:150], DOCS), clusters=2)
    odd = [(900, None, "aa", None, "x"), (901, "12 34 --", "aa", None, "x")]
    found = {r["doc_id"]: r["p"] for r in spark.createDataFrame(rows[150:] + odd, DOCS).select("doc_id", language_id.predict(F.col("text"), model).alias("p")).collect()}
    assert all(found[r[0]]["lang"] == r[2] and not found[r[0]]["rejected"] for r in rows[150:])
    assert all((found[i]["lang"], found[i]["score"], found[i]["rejected"]) == ("und", 0.0, True) for i in (900, 901))


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randint(1, 9)), None, rng.choice(("a", "a", "a", "a", "b", None)), "x") for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows + [(None, None, None, "c", "x")], DOCS)).collect()
    assert len(mixed) == 3001 and all(r["taken"] <= 2 * r["size"] for r in mixed)
    total = sum(r["size"] for r in mixed)
    for source in ("a", "b", None):
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=9)
        assert own[0]["target"] <= 2 * own[0]["source_size"]
    assert sum({r["source"]: r["target"] for r in mixed}.values()) <= 1.5 * total + 1

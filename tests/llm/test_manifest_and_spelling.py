"""Merkle manifests and spelling variants against plain loops over small made-up rows."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from rollsight.llm import merkle, spelling


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_by_levels(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, for every leaf, its siblings from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(nodes):
                siblings[i].append(nodes[place ^ 1])
        at = [place // 2 for place in at]
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_manifest_equals_a_tree_built_level_by_level(spark):
    sizes = {None: 1, "": 2, "de": 3, "en": 150, "éa": 8, "zz": 64}
    rows = [(1000 * g + i, lang, None if i % 5 == 0 else f"text {i} é" * (i % 3), "own") for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(5, "de", "again", "own"), (5, "de", "again", "own"), (None, "de", None, "own")]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, node string").repartition(5)
    trees = {lang: sorted((r[0] is not None, r[0] or 0, digest("".join(map(field, r[:3])))) for r in rows if r[1] == lang) for lang in sizes}
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree_by_levels([leaf for *_, leaf in trees[g]]) for g in order}
    root, above = tree_by_levels([built[g][0] for g in order])
    want = sorted((leaf, built[g][0], root, digest("".join(s + up))) for g, up in zip(order, above) for (*_, leaf), s in zip(trees[g], built[g][1]))
    for levels in (2, merkle.BLOCK_LEVELS):
        found = merkle.manifest(docs, ["id", "lang", "text"], "lang", "id", ["node"], levels)
        proof, back = merkle.proof_digest(F.col("witness")), merkle.folded(F.col("leaf"), F.col("witness"))
        got = found.select("*", proof.alias("proof"), back.alias("back"), merkle.folded(F.lit("0" * 64), F.col("witness")).alias("wrong")).collect()
        assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got) == want
        assert {r["back"] for r in got} == {root} and root not in {r["wrong"] for r in got} and {r["node"] for r in got} == {"own"}
    assert merkle.manifest(docs.limit(0), ["id"], "lang", "id").count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice((5, 6, 7)))) for _ in range(250)} | {"a" * 900, "a" * 901, "b" * 40, "abcd", "aaaaa", "aaaaaa"}
    counts = {w: rng.choice((1, 3, 3, 4, 7, 9, 20, 60)) for w in words}
    rows = [(w, part, "own") for w, n in counts.items() for part in (n // 2, n - n // 2)] + [(None, 5, "own"), ("", 5, "own")]
    found = spelling.variant_groups(spark.createDataFrame(rows, "word string, n long, node string").repartition(4)).collect()
    kept = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in kept if one_edit_apart(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 2 * kept[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}
    assert len(found) == len(kept) and {tuple(r) for r in found} == want
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été-ÉTÉ x1Y ß× X"), (2, None), (3, ""), (4, "日本"), (None, "x" * 100_000)], "doc_id long, body string")
    assert {tuple(r) for r in spelling.letter_runs(docs, "body", "doc_id").collect()} == {(1, "x", 2), (1, "y", 1), (1, "ß×", 1), (1, "Été", 1), (1, "ÉtÉ", 1), (None, "x" * 100_000, 1)}

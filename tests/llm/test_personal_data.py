"""Personal data: patterns against their plain regular expressions, and labels that spread to words no pattern matches.

All names, numbers and addresses are made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from rollsight.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m)),
        "phone": lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return sorted((m.start(), i, m.end()) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if checks[kind](m.group()))


def number(rng: random.Random, valid: bool) -> str:
    head = "".join(rng.choice("0123456789") for _ in range(15))
    return next(head + d for d in "0123456789" if luhn(head + d) == valid)


def test_matches_equal_the_plain_patterns():
    rng = random.Random(3)
    pieces = ["a@b.c", "@", "x.y@", "1.2.3.4", "256.1.1.1", "1.2.3", ".", "+1 (528) 555-3435", "+", "12", "é", " ", "-", "  ", "a", "007.1.2.3", "4111 1111 1111 1111", "4111111111111111", "(", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert pd.matched_spans(text) == plain_spans(text), text
    for long in ("1" * 300_000, "a" * 300_000 + "@x", "1." * 100_000, "1 " * 100_000, "+1(" * 100_000, "a@" * 100_000):
        assert pd.matched_spans(long) is not None


def test_labels_spread_to_similar_words_and_nowhere_else(spark):
    rng = random.Random(5)
    rows = []
    for i in range(240):
        card, wrong, tail = number(rng, True), number(rng, False), f"{rng.randrange(100, 1000)}-{rng.randrange(1000, 10000)}"
        slip = card[:7] + str((int(card[7]) + 1) % 10) + card[8:]
        head = f"Pay with {card} not {wrong}, call +1 (528) {tail}. "
        rows.append((i, head + f"Again: {slip}, or {tail}!" if i % 4 == 0 else head + f"Room {rng.randrange(1000)} holds {number(rng, False)}."))
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, "no digits"), (903, "x" * 200_000 + " 5")], "doc_id long, text string")
    model = pd.fit(docs, texts=150)
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", pd.find_personal_data(F.col("text"), model).alias("found")).collect()}
    right = extra = 0
    for i, text in rows:
        assert [(s["start"], pd.KINDS.index(s["kind"]), s["end"]) for s in found[i] if s["matched"]] == plain_spans(text)
        added = [(s["kind"], text[s["start"] : s["end"]]) for s in found[i] if not s["matched"]]
        again = re.search(r"Again: (\S+), or (\S+)!", text)
        want = {("card", again[1]), ("phone", again[2])} if again else set()
        right += len(want & set(added))
        extra += len(set(added) - want)
    assert right >= 0.9 * 2 * 60 and extra <= 5
    assert all(found[i] == [] for i in range(900, 904))


def test_an_empty_table_teaches_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(pd.find_personal_data(F.col("text"), pd.fit(docs))).count() == 0
    assert [s["kind"] for s in pd.spans_of(["a@b.example, a@b.exampel"], pd.fit_texts([]))[0]] == ["email", "email"]


def test_texts_without_any_match_are_judged_too():
    rng = random.Random(11)
    octets = lambda: ".".join(str(rng.randrange(256)) for _ in range(4))
    model = pd.fit_texts([f"Host {octets()} serves {rng.randrange(1000)} users of m{i}@mail.example and room {rng.randrange(100)}." for i in range(150)])
    found = pd.spans_of(["Ask 10.2.3.400 now", "nothing here", "Room 12 has 3 doors"], model)
    assert found == [[{"kind": "ip", "start": 4, "end": 14, "matched": False}], [], []]

"""URL rules, web archives and nearest neighbours against brute force and exact round trips."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollsight.llm import nearest_neighbours, url_filter, warc


def judge(url, rules):
    """Host, path, rule and verdict of a URL, by trying every rule."""
    rest = url.partition("://")[2] if url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
    fits = [(len(r), r, v) for r, v in rules for h, slash, p in [r.partition("/")] if ("." + host).endswith("." + h) and path.startswith(slash + p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_equal_a_plain_loop(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    urls = [None, "", "nothing", "http://Example.COM/en/1", "http://www.example.com/en/x?y", "http://a.www.example.com/en/", "https://example.com", "http://notexample.com/en/", "x://net/es/1", "http://a.net/es", "http://a.net/EN/#/es/", "http://org/com/", "://com/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, key string")
    listed = spark.createDataFrame(rules, "rule string, verdict string")
    found = url_filter.filter_urls(pages, listed).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == {i: judge(u, rules) for i, u in enumerate(urls)}
    assert {r["key"] for r in found} == {"kept"}
    assert url_filter.filter_urls(pages.limit(0), listed).count() == 0
    assert {(r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, listed.limit(0)).collect()} == {(None, "allow")}


def test_rules_of_many_shapes_in_one_part_or_several(spark):
    rng = random.Random(3)
    name = lambda: "".join(rng.choice("ab") for _ in range(rng.randint(1, 3)))
    address = lambda labels, steps: ".".join(name() for _ in range(rng.randint(1, labels))) + "".join("/" + name() for _ in range(rng.randint(0, steps)))
    rules = sorted({address(4, 6): rng.choice(("allow", "block")) for _ in range(600)}.items())
    urls = [f"http://{address(6, 9)}" for _ in range(1500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    want = {i: judge(u, rules) for i, u in enumerate(urls)}
    assert len({rule for _, _, rule, _ in want.values()}) > 50
    for most in (1000, 250):
        found = url_filter.filter_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"), most).collect()
        assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == want


def test_archives_give_back_every_page(spark, scratch):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é" * 70_000, "<p>one</p>", "tiny"]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://example.com/{i}\r\n", h) for i, h in enumerate(html)] + [(None, None, "tiny")], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(3), str(scratch / "all"))
    found = {r["page_id"]: r for r in warc.read_archives(spark, str(scratch / "all")).collect()}
    first = {"": 1, "<p>one</p>": 0, "é" * 70_000: 4, "tiny": 6}
    for i, text in enumerate(html):
        body, r = (text or "").encode(), found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), warc.payload_digest(body))
        original = first[text or ""]
        assert (r["record_type"], r["refers_to"]) == (("response", None) if i == original else ("revisit", original))
        assert r["payload"] == (body if i == original else None)
    assert found[None]["refers_to"] == 6
    warc.write_archives(pages, str(scratch / "large"), least_bytes=100)
    assert warc.read_archives(spark, str(scratch / "large")).where("record_type = 'revisit'").count() == 0
    warc.write_archives(pages.limit(0), str(scratch / "none"))
    assert warc.read_archives(spark, str(scratch / "none")).count() == 0


def test_a_damaged_archive_is_refused():
    record = warc.build_record(1, None, b"text", warc.payload_digest(b"text"), None, "2026-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"text"
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"text\r\n", b"next\r\n"))


def test_neighbours_have_exact_scores_and_high_recall(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(1500, 12)).round(3)
    x[1000:1400] = x[7]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(5000, None, 0), (5020, [0.0] * 12, 0), (5040, [float("nan")] * 12, 0), (5060, [1.0, None] * 6, 0), (5080, [1.0], 0), (None, x[0].tolist(), 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key int")
    found = {}
    for r in nearest_neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, near in found.items():
        score = x @ x[q]
        order = [int(i) for i in np.lexsort((np.arange(len(x)), -score.round(9))) if i != q][:20]
        assert len(near) == 20 and all(s == pytest.approx(score[v]) for v, s in near)
        hits += len(set(order) & {v for v, _ in near})
    assert hits >= 0.9 * 20 * len(found)
    few = nearest_neighbours.nearest_neighbours(vectors.where("vec_id < 4"), F.lit(True)).groupBy("query_id").count().collect()
    assert {r["count"] for r in few} == {3} and len(few) == 4
    assert nearest_neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0

"""The corpus pipeline over small made-up documents with nulls, copies, a leaked item and columns named like the stages' own."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from rollsight.llm import quality
from tests.llm.test_text_operators import prose

OWN = ["size", "target", "taken", "copies", "good", "perplexity", "mix_size", "row_key", "copy", "row", "text_key"]


def test_documents_pass_through_unchanged(spark, scratch):
    rng = random.Random(8)
    item = prose(rng, 40)
    texts = [prose(rng, 60 + i % 50) for i in range(160)]
    texts += [texts[0], texts[0], texts[1] + " end", f"{prose(rng, 20)} {item}", None, "", "12 34"]
    rows = [(i, t, "aa", "s1" if i % 3 else None, *[f"{name} {i}" for name in OWN]) for i, t in enumerate(texts)]
    rows += [(None, prose(rng, 80), None, None, *[None] * len(OWN)), rows[5]]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in OWN)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(scratch / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(str(scratch / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(scratch / "benchmark.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, kept, str(scratch)), name.replace(" ", "-"))
        assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in kept.collect())
    assert len(ids) == len(set(ids)) and set(range(2, 120)) <= set(ids) and not {160, 161, 162, 163, 164, 165, 166} & set(ids)
    mixed = corpus_pipeline.STAGES[-1][1](spark, kept, str(scratch))
    assert mixed.columns == [*docs.columns, "mix_copy"]
    found = {tuple(r)[:-1] for r in mixed.collect()}
    assert found and found <= set(rows)
    docs.limit(0).write.mode("overwrite").parquet(str(scratch / "none" / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(str(scratch / f"{name}.parquet")).write.parquet(str(scratch / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(scratch / "none")).count() == 0


def test_quality_stage_uses_all_trusted_documents(spark, scratch):
    """What is kept follows from the model of half of all trusted texts and the limit that the other half sets."""
    rng = random.Random(12)
    word = lambda: f"w{min(rng.randrange(60), rng.randrange(60))}"
    trusted = sorted({" ".join(word() for _ in range(rng.randint(6, 12))) for _ in range(8_000)})
    mixed = [" ".join(word() if rng.random() < i / 600 else f"w{rng.randrange(60)}" for _ in range(8)) + " new" * (i % 4) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "aa", None) for i, t in enumerate(trusted + mixed)], "doc_id long, text string, lang string, source string")
    spark.range(len(trusted)).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(str(scratch / "labels.parquet"))
    known = docs.where(F.col("doc_id") < len(trusted)).withColumn("fold", F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(2)))
    sent = spark.sparkContext.broadcast(quality.fit(known.where("fold = 0")))
    x = quality.perplexity(F.col("text"), sent)
    limit = quality.SLACK * known.where("fold = 1").select(x.alias("x")).agg(F.percentile("x", F.lit(quality.QUANTILE))).first()[0]
    scores = {r["doc_id"]: r["x"] for r in docs.select("doc_id", x.alias("x")).collect()}
    kept = {r["doc_id"] for r in corpus_pipeline.good_quality(spark, docs, str(scratch)).collect()}
    assert kept == {i for i, score in scores.items() if score <= limit}
    assert 0 < len(scores) - len(kept) < 600

"""Corpus jobs over a folder of tables, each a function of ``(spark, folder)``.

The folder holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollsight.llm import bloom_lm, decontamination, language_id, mixing, near_duplicates, nearest_neighbours, personal_data, quality, token_counts, url_filter, warc
from rollsight.session import run_folder

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Whether a document is held out: one in ``parts``, by a checksum of its id (a null id is not)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides on each page's URL, and how."""
    listed = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES])
    rules = spark.range(1).select(F.inline(listed))
    return url_filter.filter_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document under a model of six sevenths of them."""
    return bloom_lm.score_texts(table(spark, folder, "documents"), ~_fold(7))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2,048."""
    counted = token_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = language_id.fit(docs.where(~_fold(4)))
    return docs.select("doc_id", _fold(4).alias("held_out"), language_id.predict(F.col("text"), model).alias("p")).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix with fixed source weights."""
    return mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, 85 % in common."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents").select("doc_id", "text"), width=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether its language's limit allows it."""
    docs = table(spark, folder, "documents")
    trusted = quality.trusted_texts(docs, table(spark, folder, "labels"))
    return quality.judge_quality(docs.select("doc_id", "lang", "text"), trusted).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with a few edits at most."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return nearest_neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    archives = run_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of what patterns match, and all spans as text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text"), personal_data.fit(docs)).alias("found"))
    matched = F.filter("found", lambda s: s["matched"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(matched, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(matched), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))

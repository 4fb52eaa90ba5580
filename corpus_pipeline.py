"""A training corpus from raw documents: five filters, each reading what the one before it wrote.

``run(spark, folder)`` applies ``STAGES`` to ``{folder}/documents.parquet``.  Every stage but the last keeps
the columns of its input and drops rows; the last repeats and drops rows to mix the sources.

Documents have ``doc_id``, ``text``, ``lang`` and ``source``, each possibly null, and any other columns; those pass through
unchanged, whatever their names.  Each stage states what becomes of null and empty texts.  Equal rows are
near duplicates of each other, and an empty table gives an empty corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollsight.llm import decontamination, language_id, mixing, near_duplicates, quality
from rollsight.llm.queries import table
from rollsight.llm.tables import written


def packed(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and the whole document in ``row``, where no result column can touch it."""
    return docs.select("doc_id", "text", "lang", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in none of the languages the documents are labelled with, null texts and texts without a letter."""
    return docs.where(~language_id.predict(F.col("text"), language_id.fit(docs))["rejected"])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that trusted text makes very unlikely, and texts without words."""
    trusted = quality.trusted_texts(docs, table(spark, folder, "labels"))
    return quality.judge_quality(packed(docs), trusted).where("good").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; texts without words are nobody's duplicate, but equal rows stay once."""
    return near_duplicates.without_near_duplicates(packed(docs)).select("row.*")


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    return decontamination.without_benchmark(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until every source has its share of the words.

    ``copy`` numbers repeats from 1; if the documents have a column of that name, the number is in ``mix_copy``.  Null and
    empty texts have no words and go or stay with their hash.
    """
    number = "copy"
    while number in {c.lower() for c in docs.columns}:
        number = f"mix_{number}"
    mixed = mixing.mix_sources(packed(docs)).where("copies > 0")
    return mixed.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(number))


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus; what each stage keeps is written to the shared folder before the next one starts."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

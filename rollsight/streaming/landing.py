"""The stream of landed report files that the history and picks streams share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollsight.sources.reports import REPORT_GLOB, read_report_csvs

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landed_stream(spark: SparkSession, landing: str, schema=None, fmt: str = "parquet",
                  files_per_trigger: int | None = None) -> DataFrame:
    """Whole files per batch, oldest first: the rows of Parquet files, or the ``path`` of each report CSV.

    Landed Parquet files have ``schema``, with ``source_file`` and ``landed_at``
    columns.  CSV files need none: a batch holds their paths only (contents are
    not read here), and :func:`batch_reports` reads each by its own header.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "csv":
        files = reader.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", REPORT_GLOB)
        return files.load(landing).select("path")
    return reader.format(fmt).schema(schema).load(landing)


def batch_reports(batch: DataFrame) -> DataFrame:
    """Raw report rows of one batch of :func:`landed_stream`."""
    if batch.columns != ["path"]:
        return batch
    return read_report_csvs(batch.sparkSession, [r["path"] for r in batch.collect()])

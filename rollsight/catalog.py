"""Named input tables under one folder.

Every job takes a folder that holds its inputs as Parquet tables named
``{folder}/{table}.parquet``; this module is the one place that knows the
layout, so a deployment can point the jobs at any warehouse path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORTS = "fo_reports"
STORED_HISTORY = "premium_db"
REPORT_FILES = "report_files"
LANDED_ARCHIVES = "landed_archives"
STORED_PICKS = "stored_picks"
SCANNER_DAYS = "scanner_days"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` (Parquet)."""
    return spark.read.parquet(table_path(folder, name))

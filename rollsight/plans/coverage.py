"""Coverage of the landing folder: which weekdays have a report, under which names.

Input is a listing with ``path, size_bytes, modified_at`` (the ``report_files``
table, or :func:`listing_of` over a folder).  Both name styles are recognised,
so a session fetched as a legacy archive is not reported missing.  There is no
holiday calendar: a weekday without a file is ``missing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollsight.functions.names import (
    historical_archive_path,
    legacy_archive_name,
    legacy_session,
    udiff_archive_name,
    udiff_session,
)
from rollsight.operators.calendar import weekdays_between
from rollsight.sources.reports import list_files

LOOKBACK_DAYS = 7  # nominal sessions the default download covers


def listing_of(spark: SparkSession, folder: str) -> DataFrame:
    """File listing of a folder in the ``report_files`` shape (contents are not read)."""
    return list_files(spark, folder).select("path", "size_bytes", F.col("landed_at").alias("modified_at"))


def counted_files(files: DataFrame) -> DataFrame:
    """Files whose name carries a valid session in either style, with ``style``."""
    u = udiff_session("path")
    lg = legacy_session("path")
    return files.select(
        "path",
        "size_bytes",
        F.coalesce(u, lg).alias("trade_date"),
        F.when(u.isNotNull(), F.lit("udiff")).when(lg.isNotNull(), F.lit("legacy")).alias("style"),
    ).where(F.col("trade_date").isNotNull())


def _window(counted: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Weekdays from ``start`` to ``end`` (``yyyy-MM-dd``), each defaulting to the first / last counted date."""
    bounds = counted.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    lo = F.lit(start).cast("date") if start else F.col("lo")
    hi = F.lit(end).cast("date") if end else F.col("hi")
    return weekdays_between(bounds, lo, hi)


def report_coverage(files: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per weekday of the window (by default first to last counted date), with its status."""
    counted = counted_files(files)
    good = F.col("size_bytes") > 0
    per_day = counted.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.max(good.cast("int")).alias("any_good"),
        F.max((good & (F.col("style") == "udiff")).cast("int")).alias("udiff"),
        F.max((good & (F.col("style") == "legacy")).cast("int")).alias("legacy"),
    )
    days = _window(counted, start, end)
    j = days.join(per_day, "trade_date", "left")
    return j.select(
        "trade_date",
        F.when(F.col("any_good") == 1, "present")
        .when(F.col("files") > 0, "unreadable")
        .otherwise("missing")
        .alias("status"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("udiff") == 1, F.lit(False)).alias("has_udiff"),
        F.coalesce(F.col("legacy") == 1, F.lit(False)).alias("has_legacy"),
    )


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Weekdays checked, present, missing and unreadable."""
    s = F.col("status")
    return coverage.agg(
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count(F.when(s == "present", 1)).cast("bigint").alias("present"),
        F.count(F.when(s == "missing", 1)).cast("bigint").alias("missing"),
        F.count(F.when(s == "unreadable", 1)).cast("bigint").alias("unreadable"),
    )


def missing_sessions(coverage: DataFrame) -> DataFrame:
    """Weekdays with no usable report, to drive a re-download."""
    return coverage.where(F.col("status") != "present").select("trade_date", "status")


def preferred_archive(files: DataFrame) -> DataFrame:
    """One usable archive per session: legacy before current style, then by path."""
    u = udiff_session("path", zip_only=True)
    lg = legacy_session("path")
    zips = files.where(F.col("size_bytes") > 0).select(
        "path",
        F.coalesce(lg, u).alias("trade_date"),
        F.when(lg.isNotNull(), F.lit(0)).when(u.isNotNull(), F.lit(1)).alias("priority"),
    ).where(F.col("trade_date").isNotNull())
    best = zips.groupBy("trade_date").agg(
        F.min(F.struct("priority", "path")).alias("b"), F.count(F.lit(1)).alias("n_archives")
    )
    return best.select(
        "trade_date",
        F.col("b.path").alias("path"),
        F.when(F.col("b.priority") == 0, "legacy").otherwise("udiff").alias("style"),
        F.col("n_archives").cast("bigint"),
    )


def archive_names(files: DataFrame) -> DataFrame:
    """For each weekday of the audited window, the names its archives are published under."""
    days = _window(counted_files(files))
    return days.select(
        "trade_date",
        legacy_archive_name("trade_date").alias("legacy"),
        udiff_archive_name("trade_date").alias("udiff"),
        historical_archive_path("trade_date").alias("historical"),
    )


def download_window(files: DataFrame, sessions: int = LOOKBACK_DAYS) -> DataFrame:
    """Weekdays from ``2 * sessions`` calendar days before the newest counted date through it."""
    counted = counted_files(files)
    bounds = counted.agg(F.max("trade_date").alias("hi"))
    days = weekdays_between(bounds, F.date_sub(F.col("hi"), 2 * sessions), F.col("hi"))
    have = counted.select("trade_date").distinct().withColumn("present", F.lit(True))
    return days.join(have, "trade_date", "left").select(
        "trade_date", F.coalesce(F.col("present"), F.lit(False)).alias("already_present")
    )

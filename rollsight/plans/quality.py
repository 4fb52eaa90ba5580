"""Data-quality views over the landed reports: files per session, flaws, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollsight.functions.dates import (
    compact_date,
    expiry_month_code,
    legacy_date,
    picks_date,
    short_date,
)
from rollsight.functions.dates import base_name
from rollsight.schemas import REPORT_NAMES
from rollsight.sources.reports import report_rows, session_from_name


def session_files(reports: DataFrame) -> DataFrame:
    """Per session: the counting file, how many files claimed the session, and its rows.

    Rows are first reduced to one row per file (count, first landing, any
    ``TradDt`` that disagrees with the name), then to one row per session by
    taking the file whose name sorts last.
    """
    dated = reports.select(
        session_from_name(F.col("source_file")).alias("trade_date"),
        base_name(F.col("source_file")).alias("source_file"),
        F.col("landed_at"),
        F.col("TradDt").cast("date").alias("TradDt"),
    ).where(F.col("trade_date").isNotNull())
    per_file = dated.groupBy("trade_date", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("landed_at"),
        F.max((~F.col("TradDt").eqNullSafe(F.col("trade_date"))).cast("int")).alias("mismatch"),
    )
    per_session = per_file.groupBy("trade_date").agg(
        F.max(F.struct("source_file", "rows", "landed_at", "mismatch")).alias("f"),
        F.count(F.lit(1)).alias("n_files"),
    )
    return per_session.select(
        "trade_date",
        F.col("f.source_file").alias("source_file"),
        F.col("n_files").cast("bigint"),
        F.col("f.rows").cast("bigint").alias("rows"),
        F.col("f.landed_at").alias("landed_at"),
        (F.col("f.mismatch") == 1).alias("tradd_mismatch"),
    )


def session_quality(reports: DataFrame) -> DataFrame:
    """Per session: rows, stock-futures rows and symbols, and counts of each known flaw.

    One aggregation over every read column gives each distinct row with its
    number of copies (combined map-side, so many copies of a row cost one row
    per task in the shuffle); every count is then a sum over those distinct
    rows per session.  ``exact_duplicates`` is rows minus distinct rows.
    """
    rows = report_rows(reports)
    listed = ["trade_date", "source_file", *REPORT_NAMES]
    distinct = rows.groupBy(*listed).agg(F.count(F.lit(1)).alias("copies"))
    stf = F.col("FinInstrmTp") == "STF"
    copies = F.col("copies")

    def copies_where(cond):
        """Copies of the distinct rows meeting ``cond``."""
        return F.sum(F.when(cond, copies).otherwise(F.lit(0)))

    out = distinct.groupBy("trade_date").agg(
        F.sum(copies).alias("rows"),
        copies_where(stf).alias("stf_rows"),
        F.count_distinct(F.when(stf, F.col("TckrSymb"))).alias("stf_symbols"),
        copies_where(stf & (F.col("ClsPric") == 0)).alias("zero_close"),
        copies_where(stf & (F.col("PrvsClsgPric") == 0)).alias("zero_prev"),
        copies_where(stf & (F.col("UndrlygPric") == 0)).alias("zero_spot"),
        copies_where(stf & F.col("TtlTrfVal").isNull()).alias("null_turnover"),
        F.sum(copies - 1).alias("exact_duplicates"),
    )
    return out.select(
        "trade_date",
        *[F.col(c).cast("bigint").alias(c) for c in
          ["rows", "stf_rows", "stf_symbols", "zero_close", "zero_prev", "zero_spot", "null_turnover",
           "exact_duplicates"]],
    )


def duplicate_contracts(reports: DataFrame) -> DataFrame:
    """Stock-futures contracts (session, symbol, expiry) listed more than once."""
    stf = report_rows(reports).where(F.col("FinInstrmTp") == "STF")
    g = stf.groupBy("trade_date", "TckrSymb", "XpryDt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("ClsPric") + F.max(F.col("ClsPric").isNull().cast("int"))).alias("n_closes"),
        F.min("ClsPric").alias("min_close"),
        F.max("ClsPric").alias("max_close"),
    )
    return g.where(F.col("n_rows") > 1).select(
        "trade_date", "TckrSymb", "XpryDt",
        F.col("n_rows").cast("bigint"), F.col("n_closes").cast("bigint"), "min_close", "max_close",
    )


def expiry_labels(reports: DataFrame) -> DataFrame:
    """Every stock-futures expiry in the date spellings the project reads and writes."""
    stf = report_rows(reports).where(F.col("FinInstrmTp") == "STF")
    d = F.col("XpryDt")
    return stf.select("XpryDt").distinct().select(
        d,
        F.date_format(d, "yyyy-MM-dd").alias("iso"),
        compact_date(d).alias("compact"),
        legacy_date(d).alias("legacy"),
        picks_date(d).alias("picks"),
        short_date(d).alias("short"),
        expiry_month_code(d).alias("month_code"),
    )

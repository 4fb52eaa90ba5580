"""The stored premium history in its wide form, read as long rows.

The wide file has ``TckrSymb`` and three columns per stored session,
``d{yyyyMMdd}_current_px``, ``d{yyyyMMdd}_next_current`` and
``d{yyyyMMdd}_far_next`` (the leading ``d`` is optional).  The session list
comes from the column names, which the driver has from the schema alone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollsight.schemas import HISTORY_METRICS, HISTORY_SCHEMA

WIDE_COLUMN = re.compile(r"^d?(\d{8})_(current_px|next_current|far_next)$")


def stored_sessions(wide: DataFrame) -> list[dt.date]:
    """Sessions named in the wide columns, whether or not any value is set."""
    out = set()
    for name in wide.columns:
        m = WIDE_COLUMN.match(name)
        if m:
            try:
                out.add(dt.datetime.strptime(m.group(1), "%Y%m%d").date())
            except ValueError:
                continue
    return sorted(out)


def _columns_by_session(wide: DataFrame) -> dict[str, dict[str, str]]:
    by_date: dict[str, dict[str, str]] = {}
    for name in wide.columns:
        m = WIDE_COLUMN.match(name)
        if m:
            by_date.setdefault(m.group(1), {})[m.group(2)] = name
    return by_date


def wide_to_long(wide: DataFrame) -> DataFrame:
    """One row per (session, symbol) with at least one non-null value.

    The stored sessions' columns are unpivoted with one ``stack`` generator (a
    narrow transformation, no shuffle), written as a single SQL expression so
    that planning costs one call however many sessions the file holds;
    all-null sessions are then dropped.
    """
    spark = wide.sparkSession
    by_date = _columns_by_session(wide)
    if not by_date:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    args = []
    for ymd, cols in sorted(by_date.items()):
        args.append(f"try_to_date('{ymd}', 'yyyyMMdd')")
        for m in HISTORY_METRICS:
            args.append(f"CAST(`{cols[m]}` AS DOUBLE)" if m in cols else "CAST(NULL AS DOUBLE)")
    stacked = wide.selectExpr(
        "TckrSymb",
        f"stack({len(by_date)}, {', '.join(args)}) AS (trade_date, {', '.join(HISTORY_METRICS)})",
    )
    return stacked.select("trade_date", "TckrSymb", *HISTORY_METRICS).where(
        F.col("trade_date").isNotNull()
        & (F.col("current_px").isNotNull() | F.col("next_current").isNotNull() | F.col("far_next").isNotNull())
    )


def read_wide_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a wide history file (Parquet, or CSV with a header) as the wide DataFrame."""
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.format(fmt).load(path)

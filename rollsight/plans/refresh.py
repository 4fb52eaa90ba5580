"""The scheduled refresh: reports into the history, picks for every session, the bundle.

Stages run in order and the first failure stops the run (later stages never
start).  Output folders under ``warehouse``:

* ``history/``  the history store (:mod:`rollsight.plans.store`)
* ``picks/``    pick CSVs partitioned by ``file_key`` (``BTST_PICKS_yyyyMMdd`` ...)
* ``bundle/``   the picks bundle JSON

The first run imports the wide stored history; later runs take the history
store as the stored state, so a rerun with no new files adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollsight.plans.bundle import picks_bundle
from rollsight.plans.premium import new_history_rows
from rollsight.plans.screener import daily_picks
from rollsight.plans.store import HistoryStore
from rollsight.sinks.writers import write_bundle, write_picks
from rollsight.sources.picks import read_picks_folder, read_stored_picks
from rollsight.sources.reports import report_rows

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("sessions_added", T.LongType()),
        T.StructField("history_rows", T.LongType()),
        T.StructField("long_rows", T.LongType()),
        T.StructField("short_rows", T.LongType()),
        T.StructField("bundle_dates", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class RefreshResult:
    """What one refresh wrote."""

    sessions_added: int
    history_rows: int
    long_rows: int
    short_rows: int
    bundle_dates: int


def refresh(spark: SparkSession, reports: DataFrame, wide: DataFrame, warehouse: str) -> RefreshResult:
    """Run the three stages and report what was written."""
    warehouse = warehouse.rstrip("/")
    store = HistoryStore(spark, f"{warehouse}/history")
    store.initialise_from_wide(wide)

    # Stage 1: history.
    stored = store.session_dates()
    new_dates = report_rows(reports, skip=stored)
    added = new_history_rows(reports, stored).persist()
    try:
        stf_sessions = (
            new_dates.where(F.col("FinInstrmTp") == "STF")
            .groupBy("trade_date", "source_file")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("trade_date", "source_file")
        )
        sessions_added = stf_sessions.count()
        if sessions_added:
            store.add(added, stf_sessions)
    finally:
        added.unpersist()
    history_rows = store.rows().count()

    # Stage 2: picks for every session.
    picks = daily_picks(reports).persist()
    try:
        per_side = {r["side"]: r["n"] for r in picks.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
        write_picks(picks, f"{warehouse}/picks")
    finally:
        picks.unpersist()

    # Stage 3: bundle rebuilt from every stored pick file.
    stored_picks = read_stored_picks(read_picks_folder(spark, f"{warehouse}/picks"))
    bundle = picks_bundle(stored_picks).persist()
    try:
        write_bundle(bundle, f"{warehouse}/bundle")
        bundle_dates = bundle.select(F.size("dates")).first()[0]
    finally:
        bundle.unpersist()

    return RefreshResult(
        sessions_added=int(sessions_added),
        history_rows=int(history_rows),
        long_rows=int(per_side.get("long", 0)),
        short_rows=int(per_side.get("short", 0)),
        bundle_dates=int(bundle_dates or 0),
    )


def refresh_frame(spark: SparkSession, result: RefreshResult) -> DataFrame:
    """The result as a one-row DataFrame."""
    return spark.createDataFrame(
        [(result.sessions_added, result.history_rows, result.long_rows, result.short_rows, result.bundle_dates)],
        RESULT_SCHEMA,
    )

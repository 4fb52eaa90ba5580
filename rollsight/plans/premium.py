"""Roll premiums: per session and stock, how the next expiries price against the nearest.

* :func:`premium_history`  long history rows ``trade_date, TckrSymb, current_px,
  next_current, far_next`` from report rows.
* :func:`premium_snapshot` the same rows with contract names, closes and a position.
* :func:`update_history`   the stored history plus every session it lacks.
* :func:`history_by_arrival` the state left by processing files one landing at a time.

Plan shape: one scan, a broadcast of the counting file per session, then a
single shuffle on (session, symbol) that serves both the expiry rank and the
pivot of the three nearest closes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollsight.functions.numeric import roll_premium, zero_to_null
from rollsight.operators.contracts import nearest_contracts
from rollsight.operators.positions import with_position
from rollsight.schemas import HISTORY_COLUMNS, HISTORY_METRICS
from rollsight.session import materialised
from rollsight.sources.history import stored_sessions, wide_to_long
from rollsight.functions.dates import base_name
from rollsight.sources.reports import dated_rows, dates_frame, file_sessions, report_rows, rows_of_files, unstored_files


def _stf(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("FinInstrmTp") == "STF")


def premium_rows(stf: DataFrame, keys: list[str] | None = None, with_names: bool = False) -> DataFrame:
    """Premium rows from stock-futures rows grouped by ``keys`` (default session, symbol).

    A group is kept when one of its three nearest contracts has a close; a close
    of 0 then counts as missing.
    """
    keys = keys or ["trade_date", "TckrSymb"]
    near = nearest_contracts(stf, 3, keys).where(
        F.col("M1_Close").isNotNull() | F.col("M2_Close").isNotNull() | F.col("M3_Close").isNotNull()
    )
    m1, m2, m3 = (zero_to_null(F.col(f"M{k}_Close")) for k in (1, 2, 3))
    cols = [*[F.col(k) for k in keys]]
    if with_names:
        cols += [
            F.col("M1_Contract"), m1.alias("M1_Close"),
            F.col("M2_Contract"), m2.alias("M2_Close"), roll_premium(m1, m2).alias("M2_vs_M1_pct"),
            F.col("M3_Contract"), m3.alias("M3_Close"), roll_premium(m2, m3).alias("M3_vs_M2_pct"),
        ]
    else:
        cols += [
            m1.alias("current_px"),
            roll_premium(m1, m2).alias("next_current"),
            roll_premium(m2, m3).alias("far_next"),
        ]
    return near.select(*cols)


def premium_history(reports: DataFrame) -> DataFrame:
    """Long premium history from raw report rows (all sessions at once)."""
    return premium_rows(_stf(report_rows(reports)))


def premium_snapshot(reports: DataFrame) -> DataFrame:
    """Per session: the three nearest contracts of each stock with premiums and a position.

    ``position`` orders a session's rows by ``M2_vs_M1_pct`` descending (missing
    last), then by symbol.
    """
    snap = premium_rows(_stf(report_rows(reports)), with_names=True)
    ranked = with_position(snap, [F.col("M2_vs_M1_pct").desc_nulls_last(), F.col("TckrSymb")], ["trade_date"])
    return ranked.select(
        "trade_date", "position", "TckrSymb",
        "M1_Contract", "M1_Close", "M2_Contract", "M2_Close", "M2_vs_M1_pct",
        "M3_Contract", "M3_Close", "M3_vs_M2_pct",
    )


def _not_in_dates(col: str, dates: list[dt.date]):
    if not dates:
        return F.lit(True)
    return ~F.col(col).isin(*[F.lit(d) for d in dates])


def stored_long(wide: DataFrame) -> DataFrame:
    """The stored wide history as long rows."""
    return wide_to_long(wide).select(*HISTORY_COLUMNS)


def new_history_rows(reports: DataFrame, stored: list[dt.date]) -> DataFrame:
    """Premium rows of report sessions absent from ``stored`` (compared by date only).

    Only files of those sessions are read.
    """
    return premium_history(rows_of_files(reports, unstored_files(reports, stored)))


def update_history(wide: DataFrame, reports: DataFrame) -> DataFrame:
    """Stored rows unchanged, plus the rows of every report session not stored yet."""
    stored = stored_sessions(wide)
    return stored_long(wide).unionByName(new_history_rows(reports, stored))


def new_sessions(wide: DataFrame, reports: DataFrame) -> DataFrame:
    """Report sessions (any instrument type) not stored, with their STF row count.

    A session whose counting file has no STF rows is still listed (with 0): it
    adds nothing and is retried on the next run.
    """
    rows = report_rows(reports, skip=stored_sessions(wide))
    return rows.groupBy("trade_date").agg(
        F.count(F.when(F.col("FinInstrmTp") == "STF", 1)).cast("bigint").alias("stf_rows")
    )


def landed_rows(batch: DataFrame, skip: list[dt.date] | None = None) -> DataFrame:
    """Typed rows of every dated file with ``trade_date``, ``source_file`` and ``landed_at``.

    Undated files and sessions in ``skip`` are left out (see
    :func:`rollsight.sources.reports.dated_rows`).
    """
    return dated_rows(batch, skip)


def first_landed_rows(rows: DataFrame, stored: list[dt.date]) -> DataFrame:
    """Per session not in ``stored``: the premium rows of the first landed file that has any.

    ``rows`` come from :func:`landed_rows`.  Premium rows are computed per file
    (grouping by session, file and symbol); the winning file per session is the
    minimum of (first landing, name) among files with rows.  That choice is one
    row per session and is broadcast back.  Output: history columns and
    ``source_file``.
    """
    if stored:
        rows = rows.join(F.broadcast(dates_frame(rows.sparkSession, stored)), "trade_date", "left_anti")
    per_file = premium_rows(_stf(rows), keys=["trade_date", "source_file", "TckrSymb"])
    landed = rows.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    with_rows = per_file.select("trade_date", "source_file").distinct().join(F.broadcast(landed), "source_file")
    winners = with_rows.groupBy("trade_date").agg(
        F.min(F.struct("landed_at", "source_file")).getField("source_file").alias("source_file")
    )
    return per_file.join(F.broadcast(winners), ["trade_date", "source_file"], "left_semi").select(
        *HISTORY_COLUMNS, "source_file"
    )


def history_by_arrival(wide: DataFrame, reports: DataFrame) -> DataFrame:
    """History as runs that take report files one landing at a time would leave it.

    Files are taken in order of their earliest ``landed_at`` (ties by name).  A
    file is computed alone; its rows are added when its session is not stored
    yet and it yields at least one row.  So per session the first landed file
    with stock-futures rows wins, even if a corrected file lands later.  The
    result does not depend on how files are split into runs, which is what
    lets the stream of :mod:`rollsight.streaming.history` match it.
    """
    start = stored_long(wide).withColumn("source_file", F.lit(None).cast("string"))
    stored = stored_sessions(wide)
    added = first_landed_rows(landed_rows(reports, stored), [])
    return start.unionByName(added)


def history_summary(history: DataFrame) -> DataFrame:
    """One row: symbols, sessions, newest session, wide value columns, rows."""
    return history.agg(
        F.count_distinct("TckrSymb").alias("symbols"),
        F.count_distinct("trade_date").alias("sessions"),
        F.max("trade_date").alias("latest"),
        (F.count_distinct("trade_date") * 3).cast("bigint").alias("value_columns"),
        F.count(F.lit(1)).alias("rows"),
    )


def history_drift(wide: DataFrame, reports: DataFrame) -> DataFrame:
    """Stored against freshly computed values, for sessions both stored and reported; other sessions' files are not read."""
    stored = stored_long(wide)
    report_dates = {r[0] for r in file_sessions(reports).where("trade_date IS NOT NULL").select("trade_date").distinct().collect()}
    shared = report_dates & set(stored_sessions(wide))
    fresh = premium_history(rows_of_files(reports, unstored_files(reports, sorted(report_dates - shared))))
    both = dates_frame(wide.sparkSession, sorted(shared))
    s = stored.join(F.broadcast(both), "trade_date", "left_semi").select(
        "trade_date", "TckrSymb", F.lit(True).alias("in_stored"),
        F.col("current_px").alias("stored_px"), F.col("next_current").alias("stored_next"),
        F.col("far_next").alias("stored_far"),
    )
    f = fresh.join(F.broadcast(both), "trade_date", "left_semi").select(
        "trade_date", "TckrSymb", F.lit(True).alias("in_fresh"),
        F.col("current_px").alias("fresh_px"), F.col("next_current").alias("fresh_next"),
        F.col("far_next").alias("fresh_far"),
    )
    j = s.join(f, ["trade_date", "TckrSymb"], "full")
    return j.select(
        "trade_date", "TckrSymb",
        F.coalesce("in_stored", F.lit(False)).alias("in_stored"),
        F.coalesce("in_fresh", F.lit(False)).alias("in_fresh"),
        "stored_px", "fresh_px", (F.col("fresh_px") - F.col("stored_px")).alias("px_diff"),
        "stored_next", "fresh_next", (F.col("fresh_next") - F.col("stored_next")).alias("next_diff"),
        "stored_far", "fresh_far", (F.col("fresh_far") - F.col("stored_far")).alias("far_diff"),
    )


def symbol_lifespan(history: DataFrame) -> DataFrame:
    """Per symbol: first and last session, sessions held, presence in the newest one, gaps.

    Gaps are counted from each session's index in the sorted list of the
    history's sessions (one row per date, so the list is small and broadcast):
    ``index(last) - index(first) + 1 - sessions``.
    """
    dates = history.select("trade_date").distinct()
    whole = Window.partitionBy()
    indexed = dates.select(
        "trade_date",
        F.row_number().over(Window.orderBy("trade_date")).alias("idx"),
        (F.col("trade_date") == F.max("trade_date").over(whole)).alias("newest"),
    )
    per = history.groupBy("TckrSymb").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_distinct("trade_date").alias("sessions"),
    )
    first_idx = F.broadcast(indexed.select(F.col("trade_date").alias("first_date"), F.col("idx").alias("i0")))
    last_idx = F.broadcast(
        indexed.select(F.col("trade_date").alias("last_date"), F.col("idx").alias("i1"), "newest")
    )
    return (
        per.join(first_idx, "first_date")
        .join(last_idx, "last_date")
        .select(
            "TckrSymb", "first_date", "last_date", F.col("sessions").cast("bigint"),
            F.col("newest").alias("in_latest"),
            (F.col("i1") - F.col("i0") + 1 - F.col("sessions")).cast("bigint").alias("gaps"),
        )
    )


def to_wide(history: DataFrame, sessions: list[dt.date] | None = None) -> DataFrame:
    """Long history as the wide file: ``TckrSymb`` then three columns per session, newest first.

    The session list (one entry per date) is collected to name the columns; the
    pivot over it is a single aggregation keyed by symbol.
    """
    if sessions is None:
        sessions = [r[0] for r in history.select("trade_date").distinct().collect()]
    sessions = sorted(set(sessions), reverse=True)
    if not sessions:
        return history.select("TckrSymb").distinct()
    keyed = history.withColumn("d", F.date_format("trade_date", "yyyyMMdd"))
    labels = [d.strftime("%Y%m%d") for d in sessions]
    piv = keyed.groupBy("TckrSymb").pivot("d", labels).agg(
        *[F.first(m, ignorenulls=True).alias(m) for m in HISTORY_METRICS]
    )
    ordered = [F.col(f"`{lab}_{m}`").alias(f"d{lab}_{m}") for lab in labels for m in HISTORY_METRICS]
    return piv.select("TckrSymb", *ordered)


def backfill_from_archives(updated: DataFrame, stored: list[dt.date], archive_rows: DataFrame) -> DataFrame:
    """``updated`` plus premium rows of archive sessions it lacks and ``stored`` does not name.

    Archive rows (``trade_date, archive`` + report columns) follow the report
    rules: per session only the archive whose name sorts last counts.  They are
    materialised first, so every archive is expanded once.
    """
    rows = archive_rows.withColumn("source_file", base_name(F.col("archive")))
    fresh = materialised(rows.where(_not_in_dates("trade_date", stored)))
    winners = F.broadcast(fresh.groupBy("trade_date").agg(F.max("source_file").alias("source_file")))
    present = F.broadcast(updated.select("trade_date").distinct())
    counting = fresh.join(winners, ["trade_date", "source_file"], "left_semi").join(present, "trade_date", "left_anti")
    return updated.unionByName(premium_rows(_stf(counting)).select(*HISTORY_COLUMNS))

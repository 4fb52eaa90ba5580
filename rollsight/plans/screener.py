"""Long and short build-up screen over front-month stock futures.

For each session the screen takes every stock whose nearest futures contract
has a positive close and previous close, scores it by a weighted sum of three
percentile ranks (price change 0.4, traded value 0.4, combined open-interest
change 0.2) and keeps the five best.  The short side takes only stocks whose
rounded price change is negative and ranks the fall instead of the rise.

Plan shape: candidates come from one aggregation keyed by (session, symbol);
both sides are produced from the same candidates by exploding a ``side``
column.  No session is ever sorted in one task (see :mod:`rollsight.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollsight.functions.classify import quadrant
from rollsight.functions.dates import picks_date
from rollsight.functions.numeric import (
    oi_change_pct,
    price_change_pct,
    r1,
    spot_premium_pct,
    to_crores,
)
from rollsight.operators.contracts import front_month_from_summary, front_month_with_oi
from rollsight.operators.positions import with_position
from rollsight.operators.ranking import top_n, with_percentile_ranks
from rollsight.session import materialised
from rollsight.sources.reports import file_sessions, report_rows, select_sessions

TOP_N = 5
# Weights of the price, traded-value and open-interest ranks in the score.
PRICE_WEIGHT, VALUE_WEIGHT, OI_WEIGHT = 0.4, 0.4, 0.2

PICK_OUTPUT = [
    "rank", "TckrSymb", "score", "price_chg_pct", "ClsPric", "UndrlygPric",
    "futures_premium_pct", "turnover_cr", "combined_oi_change", "oi_change_pct", "XpryDt", "TradDt",
]


def valid_prices(df: DataFrame) -> DataFrame:
    """Rows whose close and previous close are both positive."""
    return df.where((F.col("ClsPric") > 0) & (F.col("PrvsClsgPric") > 0))


def decliners(df: DataFrame) -> DataFrame:
    """Candidates whose rounded price change is negative (a fall that rounds to 0 is out)."""
    return df.where(F.col("price_chg_pct") < 0)


def candidates_from_stf(stf: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Front-month candidates with raw metrics from counting stock-futures rows.

    OI totals cover every expiry and are summed before the front month is
    chosen; a symbol whose front month has a bad price is dropped (the next
    expiry is not promoted).  ``keys`` defaults to (session, symbol); the stream
    screens each file alone with (session, file, symbol).
    """
    keys = keys or ["trade_date", "TckrSymb"]
    return _candidate_columns(valid_prices(front_month_with_oi(stf, keys)), keys)


def _candidate_columns(fm: DataFrame, keys: list[str]) -> DataFrame:
    return fm.select(
        *keys, "ClsPric", "PrvsClsgPric", "UndrlygPric", "TtlTrfVal",
        price_change_pct("ClsPric", "PrvsClsgPric").alias("price_chg_pct"),
        spot_premium_pct("ClsPric", "UndrlygPric").alias("futures_premium_pct"),
        to_crores("TtlTrfVal").alias("turnover_cr"),
        "combined_oi_change", "combined_prev_oi",
        oi_change_pct("combined_oi_change", "combined_prev_oi").alias("oi_change_pct"),
        picks_date("XpryDt").alias("XpryDt"),
        F.col("XpryDt").alias("expiry"),
        "TradDt",
    )


def candidates_from_summary(summary: DataFrame) -> DataFrame:
    """Candidates from per-contract summaries (:func:`rollsight.operators.contracts.contract_summary`)."""
    return _candidate_columns(valid_prices(front_month_from_summary(summary)), ["trade_date", "TckrSymb"])


def build_up_candidates(reports: DataFrame) -> DataFrame:
    """Every valid front-month stock future per session with the screen's raw metrics."""
    stf = report_rows(reports).where(F.col("FinInstrmTp") == "STF")
    return candidates_from_stf(stf).drop("expiry")


def scored(candidates: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Both sides' percentile ranks and score for every candidate.

    ``group`` defaults to (session,); ``side`` is always added to it.  A short
    row exists only for a negative rounded price change.
    """
    group = [*(group or ["trade_date"]), "side"]
    sides = F.when(F.col("price_chg_pct") < 0, F.array(F.lit("long"), F.lit("short"))).otherwise(
        F.array(F.lit("long"))
    )
    both = candidates.withColumn("side", F.explode(sides))
    price_key = F.when(F.col("side") == "short", -F.col("price_chg_pct")).otherwise(F.col("price_chg_pct"))
    ranked = with_percentile_ranks(
        both,
        group,
        {"price_rank": price_key, "vol_rank": F.col("TtlTrfVal"), "oi_rank": F.col("combined_oi_change")},
        "TckrSymb",
    )
    return ranked.withColumn(
        "score",
        r1(
            F.lit(PRICE_WEIGHT) * F.col("price_rank")
            + F.lit(VALUE_WEIGHT) * F.col("vol_rank")
            + F.lit(OI_WEIGHT) * F.col("oi_rank")
        ),
    )


def pick_order():
    """Order of the picks within a session and side: score descending (missing last), then symbol."""
    return [F.col("score").desc_nulls_last(), F.col("TckrSymb").asc()]


def picks_from_candidates(
    candidates: DataFrame, n: int = TOP_N, group: list[str] | None = None
) -> DataFrame:
    """Top ``n`` per (group, side), with the pick columns."""
    group = group or ["trade_date"]
    s = scored(candidates, group)
    top = top_n(s, [*group, "side"], pick_order(), n)
    return top.select(*group, "side", F.col("rank").cast("int"), *PICK_OUTPUT[1:], "expiry")


def daily_picks(reports: DataFrame, n: int = TOP_N) -> DataFrame:
    """Both sides' top ``n`` for every session."""
    stf = report_rows(reports).where(F.col("FinInstrmTp") == "STF")
    return picks_from_candidates(candidates_from_stf(stf), n).drop("expiry")


def side_picks(reports: DataFrame, side: str, n: int = TOP_N) -> DataFrame:
    """One side's top ``n`` for every session."""
    return daily_picks(reports, n).where(F.col("side") == side).drop("side")


def build_up_scores(reports: DataFrame) -> DataFrame:
    """Every candidate's ranks and score on both sides, with its place in the pick order."""
    stf = report_rows(reports).where(F.col("FinInstrmTp") == "STF")
    placed = with_position(scored(candidates_from_stf(stf)), pick_order(), ["trade_date", "side"])
    return placed.select("trade_date", "side", "TckrSymb", "price_rank", "vol_rank", "oi_rank", "score", "position")


def landed_sessions(reports: DataFrame) -> list[str]:
    """Sessions of all dated report files as ``yyyyMMdd``, newest first; only file names are read."""
    dates = file_sessions(reports).where("trade_date IS NOT NULL").select("trade_date").distinct().collect()
    return [f"{r[0]:%Y%m%d}" for r in sorted(dates, reverse=True)]


def session_candidates(reports: DataFrame, date: str) -> DataFrame:
    """Candidates of one session given as ``yyyyMMdd``; an unknown date gives no rows.

    Every file of the session carries the date in its name, so a filter on the raw column reaches
    the scan, and the file choice is still made among all of them.
    """
    rows = select_sessions(report_rows(reports.where(F.col("source_file").contains(date))), date)
    return candidates_from_stf(rows.where(F.col("FinInstrmTp") == "STF"))


def newest_picks(reports: DataFrame, n: int = TOP_N) -> DataFrame:
    """Both sides of the newest session that has candidates.

    Sessions are tried from the newest on, each reading its own files only; a special session
    without stock futures is the usual reason for a second try.
    """
    candidates = session_candidates(reports, "no session")
    for date in landed_sessions(reports):
        found = materialised(session_candidates(reports, date))
        if not found.isEmpty():
            candidates = found
            break
    return picks_from_candidates(candidates, n).drop("expiry")


def build_up_latest(reports: DataFrame, n: int = TOP_N) -> DataFrame:
    """Both sides for the newest landed session only."""
    newest = next(iter(landed_sessions(reports)), "no session")
    return picks_from_candidates(session_candidates(reports, newest), n).select(
        "trade_date", "side", "rank", "TckrSymb", "score", "price_chg_pct", "turnover_cr",
        "combined_oi_change", "oi_change_pct",
    )


def build_up_for_date(reports: DataFrame, date: str, n: int = TOP_N) -> DataFrame:
    """Both sides for one session given as ``yyyyMMdd``; an unknown date gives no rows."""
    return picks_from_candidates(session_candidates(reports, date), n).select(
        "side", "rank", "TckrSymb", "score", "price_chg_pct", "ClsPric", "turnover_cr",
        "combined_oi_change", "oi_change_pct",
    )


def buildup_quadrants(reports: DataFrame) -> DataFrame:
    """Each candidate's quadrant by the signs of price change and combined OI change."""
    c = build_up_candidates(reports)
    return c.select(
        "trade_date", "TckrSymb", "price_chg_pct", "combined_oi_change",
        quadrant("price_chg_pct", "combined_oi_change").alias("quadrant"),
    )


def buildup_grid(quadrants: DataFrame) -> DataFrame:
    """A row for every stock and session of ``quadrants``; values are NULL where the stock has no row.

    Each stock carries the array of sessions (one date each) and meets its own rows in one join.
    """
    rows = materialised(quadrants)
    sessions = rows.agg(F.array_sort(F.collect_set("trade_date")).alias("days"))
    cells = rows.select("TckrSymb").distinct().crossJoin(F.broadcast(sessions)).select("TckrSymb", F.explode("days").alias("trade_date"))
    return cells.join(rows, ["TckrSymb", "trade_date"], "left").select("TckrSymb", "trade_date", "quadrant", "price_chg_pct", "combined_oi_change")


def buildup_runs(quadrants: DataFrame) -> DataFrame:
    """Longest chains of successive sessions in which a stock keeps its quadrant, with the move over each.

    A session is numbered among all sessions with any row, so days without a report break nothing.  A missing or neutral
    session ends a run.  Within a stock and quadrant, session number minus place is the same for a whole run.
    ``price_move`` compounds the daily changes in percent; ``running`` tells runs that reach the newest session.
    """
    rows = materialised(quadrants)
    days = rows.select("trade_date").distinct()
    numbered = days.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("number"), F.max("trade_date").over(Window.partitionBy()).alias("newest"))
    held = rows.where("quadrant != 'neutral'").join(F.broadcast(numbered), "trade_date")
    place = F.row_number().over(Window.partitionBy("TckrSymb", "quadrant").orderBy("trade_date"))
    runs = held.withColumn("run", F.col("number") - place).groupBy("TckrSymb", "quadrant", "run").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("sessions"),
        ((F.product(1 + F.col("price_chg_pct") / 100) - 1) * 100).alias("price_move"), F.sum("combined_oi_change").alias("oi_change"),
        (F.max("trade_date") == F.first("newest")).alias("running"),
    )
    return runs.select("TckrSymb", "first_date", "quadrant", "last_date", "sessions", "price_move", "oi_change", "running")

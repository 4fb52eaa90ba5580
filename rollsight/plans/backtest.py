"""Back-tests of the screen: how its stocks moved by the next session, what the picks earned, and which weights fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollsight.functions.numeric import price_change_pct, zero_to_null
from rollsight.operators.contracts import contract_summary
from rollsight.operators.ranking import top_n
from rollsight.plans.screener import TOP_N, candidates_from_summary, pick_order, scored
from rollsight.session import materialised

RANKS = ["price_rank", "vol_rank", "oi_rank"]
FIT_COLUMNS = ["intercept", "w_price", "w_vol", "w_oi", "r_squared"]
FIT_SCHEMA = "side string, n long, " + ", ".join(f"{c} double" for c in FIT_COLUMNS)
# Ranks are a line or plane of each other if their correlations leave less than this in some direction.
LEAST_SPREAD = 1e-9


def with_next_move(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Add ``next_date``, ``next_close`` and ``next_chg_pct`` of each row's own contract.

    ``rows`` needs ``trade_date, TckrSymb, ClsPric, expiry``; ``summary`` is
    :func:`rollsight.operators.contracts.contract_summary` of the counting stock-futures rows, one row per
    contract and session.  The next session is the first later one with stock-futures rows: sessions are
    one row per date, so the ``lead`` over them is small.
    """
    sessions = summary.select("trade_date").distinct()
    nxt = sessions.select("trade_date", F.lead("trade_date").over(Window.orderBy("trade_date")).alias("next_date"))
    closes = summary.select(
        F.col("trade_date").alias("next_date"), "TckrSymb", F.col("XpryDt").alias("expiry"), zero_to_null(F.col("first.ClsPric")).alias("next_close")
    )
    later = rows.join(F.broadcast(nxt), "trade_date", "left").join(closes, ["next_date", "TckrSymb", "expiry"], "left")
    return later.withColumn("next_chg_pct", price_change_pct(F.col("next_close"), F.col("ClsPric")))


def picks_followthrough(picks: DataFrame, summary: DataFrame) -> DataFrame:
    """Next-session close of each pick's front-month contract and whether it favoured the side.

    ``picks`` also needs ``side`` and ``rank`` (see :func:`with_next_move` for the rest).
    """
    out = with_next_move(picks, summary).select("trade_date", "side", "rank", "TckrSymb", "ClsPric", "next_date", "next_close", "next_chg_pct")
    good = ((F.col("side") == "long") & (F.col("next_chg_pct") > 0)) | (
        (F.col("side") == "short") & (F.col("next_chg_pct") < 0)
    )
    return out.withColumn(
        "outcome",
        F.when(F.col("next_chg_pct").isNull(), F.lit(None))
        .when(F.col("next_chg_pct") == 0, "flat")
        .when(good, "win")
        .otherwise("loss"),
    )


def _gain() -> Column:
    """What a trade on the row's side earned, in percent."""
    return F.when(F.col("side") == "short", -F.col("next_chg_pct")).otherwise(F.col("next_chg_pct"))


def scored_with_gains(stf: DataFrame) -> DataFrame:
    """Every candidate on both sides with ranks, score and ``gain`` by the next session (NULL if there is none).

    ``stf`` are counting stock-futures rows, read once.
    """
    summary = materialised(contract_summary(stf))
    return with_next_move(scored(candidates_from_summary(summary)), summary).withColumn("gain", _gain())


def picks_equity_curve(candidates: DataFrame, n: int = TOP_N) -> DataFrame:
    """Growth of money that follows each session's ``n`` picks to the next session, beside trading every candidate.

    ``candidates`` come from :func:`scored_with_gains`.  Averages are over trades with a gain; a session without any
    leaves the growth as it was.  The growth windows hold one row for each session and side.
    """
    rows = materialised(candidates.select("trade_date", "side", "TckrSymb", "score", "gain"))

    def averages(trades: DataFrame, count: str, mean: str) -> DataFrame:
        average = F.avg("gain")
        return trades.groupBy("trade_date", "side").agg(F.count("gain").alias(count), F.when(F.abs(average) < 1e-9, 0.0).otherwise(average).alias(mean))

    picked = averages(top_n(rows, ["trade_date", "side"], pick_order(), n), "trades", "mean_gain")
    both = picked.join(averages(rows, "bench_trades", "bench_gain"), ["trade_date", "side"])
    so_far = Window.partitionBy("side").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def growth(mean: str) -> Column:
        return F.product(1 + F.coalesce(F.col(mean), F.lit(0.0)) / 100).over(so_far)

    return both.select(
        "trade_date", "side", "trades", "mean_gain", growth("mean_gain").alias("growth"), "bench_trades", "bench_gain", growth("bench_gain").alias("bench_growth")
    )


def screen_weight_fit(candidates: DataFrame) -> DataFrame:
    """Least-squares weights of the three ranks for the next session's gain, for each side.

    ``candidates`` come from :func:`scored_with_gains`; rows without a gain or a rank are left out.  Two
    aggregations, the means and then the products of deviations from them, leave one small row for each side, and only those are
    solved on the driver.  If the best weights are not unique (fewer than four rows, or ranks that depend on each
    other), everything but ``n`` is NULL.
    """
    names = [*RANKS, "gain"]
    rows = materialised(candidates.select("side", *names).dropna())
    means = rows.groupBy("side").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in names], (F.min("gain") == F.max("gain")).alias("flat"))
    around = rows.join(F.broadcast(materialised(means)), "side")
    products = [F.sum((F.col(a) - F.col(f"m_{a}")) * (F.col(b) - F.col(f"m_{b}"))).alias(f"{a}*{b}") for a in names for b in names]
    sums = around.groupBy("side", "n", "flat", *[f"m_{c}" for c in names]).agg(*products).collect()
    return rows.sparkSession.createDataFrame([(r["side"], r["n"], *_solved(r, names)) for r in sums], FIT_SCHEMA)


def _solved(sums, names: list[str]) -> list[float | None]:
    table = np.array([[sums[f"{a}*{b}"] for b in names] for a in names])
    spread, toward = table[:-1, :-1], table[:-1, -1]
    scale = np.sqrt(np.diag(spread))
    if sums["n"] < len(names) or not scale.all() or np.linalg.eigvalsh(spread / np.outer(scale, scale))[0] < LEAST_SPREAD:
        return [None] * len(FIT_COLUMNS)
    weights = np.linalg.solve(spread / np.outer(scale, scale), toward / scale) / scale
    intercept = sums["m_gain"] - sum(w * sums[f"m_{c}"] for w, c in zip(weights, RANKS))
    return [float(intercept), *map(float, weights), None if sums["flat"] else float(weights @ toward / table[-1, -1])]

"""How rolls move: premium changes between a stock's sessions and open-interest rollover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollsight.functions.numeric import r2


def premium_change(history: DataFrame) -> DataFrame:
    """Per history row: the stock's previous session and the change of both roll premiums.

    The window runs per symbol over its sessions (one row per session, so a
    symbol's partition is as long as the history, not the data).
    """
    w = Window.partitionBy("TckrSymb").orderBy("trade_date")
    prev_next = F.lag("next_current").over(w)
    prev_far = F.lag("far_next").over(w)
    return history.select(
        "trade_date",
        "TckrSymb",
        F.lag("trade_date").over(w).alias("prev_date"),
        "next_current",
        r2(F.col("next_current") - prev_next).alias("next_change"),
        "far_next",
        r2(F.col("far_next") - prev_far).alias("far_change"),
    )


def premium_trend(history: DataFrame, sessions: int = 10) -> DataFrame:
    """Per stock: the slope of the near roll premium over the newest ``sessions`` sessions of the history.

    Sessions are numbered from the oldest of them, so a session without a premium leaves a gap, and the
    least-squares slope is in percentage points per session.  Slopes within rounding of zero
    are 0; stocks with fewer than two premiums there have none.
    """
    newest = history.select("trade_date").distinct().orderBy(F.desc("trade_date")).limit(sessions)
    numbered = newest.withColumn("x", F.row_number().over(Window.orderBy("trade_date")).cast("double"))
    y = F.when(F.col("x").isNotNull(), F.col("next_current"))
    slope = F.regr_slope(y, F.col("x"))
    return (
        history.join(F.broadcast(numbered), "trade_date", "left")
        .groupBy("TckrSymb")
        .agg(F.count(y).alias("points"), slope.alias("slope"))
        .withColumn("slope", F.when(F.abs("slope") < 1e-9, 0.0).otherwise(F.col("slope")))
        .withColumn("slope", F.when(F.col("points") >= 2, F.col("slope")))
    )


def rollover_share(stf: DataFrame) -> DataFrame:
    """Per session and stock: open interest beyond the front expiry as a share of all of it.

    ``front_oi`` sums the open interest of the nearest expiry's rows, ``total_oi`` of
    all expiries (nulls skipped, 0 when none); ``rollover_pct`` is
    ``r2((total_oi - front_oi) / total_oi * 100)``, NULL when ``total_oi`` is 0.
    Two map-side-combined aggregations: per contract, then per stock.
    """
    per_expiry = stf.groupBy("trade_date", "TckrSymb", "XpryDt").agg(
        F.coalesce(F.sum("OpnIntrst"), F.lit(0)).alias("oi")
    )
    per_stock = per_expiry.groupBy("trade_date", "TckrSymb").agg(
        F.min(F.struct("XpryDt", "oi")).alias("front"),
        F.sum("oi").alias("total_oi"),
        F.count(F.lit(1)).alias("n_expiries"),
    )
    return per_stock.select(
        "trade_date",
        "TckrSymb",
        F.col("front.XpryDt").alias("front_expiry"),
        F.col("front.oi").cast("bigint").alias("front_oi"),
        F.col("total_oi").cast("bigint"),
        F.col("n_expiries").cast("bigint"),
        r2(
            F.try_divide((F.col("total_oi") - F.col("front.oi")).cast("double"),
                         F.when(F.col("total_oi") != 0, F.col("total_oi")).cast("double"))
            * F.lit(100.0)
        ).alias("rollover_pct"),
    )

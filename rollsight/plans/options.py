"""Open interest in options: put-call ratio and the strike at which holders would be paid least."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollsight.sources.reports import report_rows

OPTION_KEY = ["trade_date", "TckrSymb", "XpryDt"]
# Exact sums: two strikes with equal payouts must stay equal, which rounding in doubles could break.
EXACT_PRICE, EXACT_PAYOUT = "decimal(18,4)", "decimal(38,4)"


def option_rows(reports: DataFrame) -> DataFrame:
    """Counting rows of stock and index options: ``trade_date, TckrSymb, XpryDt, OptnTp, StrkPric, OpnIntrst``."""
    rows = report_rows(reports, extra=["StrkPric", "OptnTp"])
    options = rows.where(F.col("FinInstrmTp").isin("STO", "IDO") & F.col("OptnTp").isin("CE", "PE"))
    return options.select(*OPTION_KEY, "OptnTp", "StrkPric", "OpnIntrst")


def option_max_pain(options: DataFrame) -> DataFrame:
    """Per session, underlying and expiry: open interest of calls and puts, their ratio, and the strike of least payout.

    If the price settles at K, a call with strike S pays K - S below K and a put S - K above it.  With running
    sums of open interest, and of open interest times strike, in strike order, the payout at every strike follows
    from its own row, so strikes are never paired.  Ties go to the lowest strike; without any open interest
    ``max_pain`` and ``min_payout`` are NULL.  Rows without a strike or open interest are left out.
    """
    kept = options.where("StrkPric IS NOT NULL AND OpnIntrst IS NOT NULL")
    per_strike = kept.groupBy(*OPTION_KEY, "StrkPric").agg(
        *[F.coalesce(F.sum(F.when(F.col("OptnTp") == kind, F.col("OpnIntrst"))), F.lit(0)).alias(name) for kind, name in (("CE", "calls"), ("PE", "puts"))]
    )
    strike = F.col("StrkPric").cast(EXACT_PRICE)
    every = Window.partitionBy(*OPTION_KEY)
    up_to = every.orderBy("StrkPric").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def worth(side: str) -> Column:
        return (F.col(side) * strike).cast(EXACT_PAYOUT)

    calls_below, calls_worth = F.sum("calls").over(up_to), F.sum(worth("calls")).over(up_to)
    puts_above = F.sum("puts").over(every) - F.sum("puts").over(up_to)
    puts_worth = F.sum(worth("puts")).over(every) - F.sum(worth("puts")).over(up_to)
    payout = ((calls_below - puts_above) * strike).cast(EXACT_PAYOUT) - calls_worth + puts_worth
    totals = per_strike.withColumn("payout", payout).groupBy(*OPTION_KEY).agg(
        F.sum("calls").alias("call_oi"), F.sum("puts").alias("put_oi"), F.min(F.struct("payout", "StrkPric")).alias("least")
    )
    traded = (F.col("call_oi") != 0) | (F.col("put_oi") != 0)
    return totals.select(
        *OPTION_KEY, "call_oi", "put_oi", F.when(F.col("call_oi") != 0, F.col("put_oi") / F.col("call_oi")).alias("put_call_ratio"),
        F.when(traded, F.col("least.StrkPric")).alias("max_pain"), F.when(traded, F.col("least.payout").cast("double")).alias("min_payout"),
    )

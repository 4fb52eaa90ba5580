"""One continuous futures price for each stock, without the jumps between contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollsight.functions.numeric import zero_to_null
from rollsight.operators.contracts import contract_summary


def continuous_futures(stf: DataFrame) -> DataFrame:
    """Near-month close of each stock and session, and the same back-adjusted for changes of contract.

    Where a stock's nearest expiry differs from that of its row before, ``roll_ratio`` is what the new contract
    cost in the earlier session, divided by what the old one did; NULL if the new one had no price then.
    ``adj_close`` is the close times the ratios of all later rows, so the newest price stays as it is and
    a series has only the moves that a holder who rolled over would have seen.

    ``stf`` are counting stock-futures rows.  One aggregation leaves a row for each session and stock, so the
    windows over a stock hold one row a session.
    """
    day = contract_summary(stf).groupBy("trade_date", "TckrSymb").agg(
        F.min(F.struct("XpryDt", F.col("first.ClsPric").alias("close"), "first")).alias("near"),
        F.map_from_entries(F.collect_list(F.struct("XpryDt", "first.ClsPric"))).alias("closes"),
    )
    day = day.select("trade_date", "TckrSymb", "near.XpryDt", F.col("near.first.ClsPric").alias("ClsPric"), "closes").where("ClsPric > 0")
    by_stock = Window.partitionBy("TckrSymb")
    before = by_stock.orderBy("trade_date")
    rolled = F.lag("XpryDt").over(before) != F.col("XpryDt")
    new_then = zero_to_null(F.element_at(F.lag("closes").over(before), F.col("XpryDt")))
    ratios = day.withColumn("roll_ratio", F.when(rolled, new_then / F.lag("ClsPric").over(before)))
    later = by_stock.orderBy(F.col("trade_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    adjusted = F.col("ClsPric") * F.coalesce(F.product("roll_ratio").over(later), F.lit(1.0))
    return ratios.select("trade_date", "TckrSymb", "XpryDt", "ClsPric", "roll_ratio", adjusted.alias("adj_close"))

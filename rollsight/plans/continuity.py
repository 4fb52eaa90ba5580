"""Whether each report carries on from the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollsight.sources.reports import report_rows

SESSION_TYPE = ["trade_date", "FinInstrmTp"]
CONTRACT = ["FinInstrmTp", "FinInstrmId"]
COUNTS = ["contracts", "carried", "dropped", "close_breaks", "oi_breaks"]


def report_continuity(reports: DataFrame) -> DataFrame:
    """Per session and instrument type: contracts carried over from the session before, and those that do not fit it.

    A contract breaks if none of its rows states a previous close (or an open interest before its change) that a row of the session before had.
    ``dropped`` counts contracts that are gone although they had not expired.  Missing values fit nothing.

    One aggregation leaves a row for each contract and session with its different values; a contract is then compared with its own
    neighbours in time, so sessions are never joined with each other.
    """
    rows = report_rows(reports, extra=["FinInstrmId"])
    held = rows.groupBy(*SESSION_TYPE, "FinInstrmId").agg(
        F.max("XpryDt").alias("expiry"),
        F.collect_set("ClsPric").alias("closes"),
        F.collect_set("PrvsClsgPric").alias("stated_closes"),
        F.collect_set("OpnIntrst").alias("interest"),
        F.collect_set(F.col("OpnIntrst") - F.col("ChngInOpnIntrst")).alias("stated_interest"),
    )
    in_time = Window.partitionBy("FinInstrmTp").orderBy("trade_date")
    sessions = rows.select(*SESSION_TYPE).distinct().select(  # a row for each session and type
        *SESSION_TYPE, F.lag("trade_date").over(in_time).alias("prev_date"), F.lead("trade_date").over(in_time).alias("next_date")
    )
    own = Window.partitionBy(*CONTRACT).orderBy("trade_date")
    before, after = F.lag(F.struct("trade_date", "closes", "interest")).over(own), F.lead("trade_date").over(own)
    seen = held.join(F.broadcast(sessions), SESSION_TYPE).withColumns({"before": before, "after": after})
    carried = F.coalesce(F.col("before.trade_date") == F.col("prev_date"), F.lit(False))
    missing = F.coalesce((F.col("expiry") >= F.col("next_date")) & ~F.col("after").eqNullSafe(F.col("next_date")), F.lit(False))

    def breaks(stated: str, earlier: str):
        return carried & ~F.arrays_overlap(stated, f"before.{earlier}")

    here = [F.lit(True), carried, F.lit(False), breaks("stated_closes", "closes"), breaks("stated_interest", "interest")]
    later = [F.lit(False), F.lit(False), missing, F.lit(False), F.lit(False)]
    facts = [
        F.struct(F.col(day).alias("trade_date"), *[flag.cast("long").alias(name) for name, flag in zip(COUNTS, flags)])
        for day, flags in (("trade_date", here), ("next_date", later))
    ]
    counts = seen.select("FinInstrmTp", F.inline(F.array(*facts))).where("trade_date IS NOT NULL").groupBy(*SESSION_TYPE).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return counts.join(F.broadcast(sessions), SESSION_TYPE).select(*SESSION_TYPE, "prev_date", *COUNTS)

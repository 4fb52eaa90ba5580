"""Every state that the premium history has had, as corrected reports landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollsight.plans.premium import premium_rows
from rollsight.schemas import HISTORY_COLUMNS, HISTORY_METRICS, STOCK_FUTURE
from rollsight.sources.reports import dated_rows

STOCK_SESSION = ["trade_date", "TckrSymb"]


def premium_history_versions(reports: DataFrame) -> DataFrame:
    """One row for each version of a stock's premiums in a session, with the time from which and until which it was known.

    A session's files apply in the order in which they landed.  Each replaces the session: a stock whose values change gets
    a new version, one that the file lacks is withdrawn, and a repeated file changes nothing.  Files without premiums are
    passed over.  ``valid_to`` is NULL for what is still known.
    """
    rows = dated_rows(reports)
    states = premium_rows(rows.where(F.col("FinInstrmTp") == STOCK_FUTURE), [*STOCK_SESSION, "source_file"])
    landed = rows.groupBy("trade_date", "source_file").agg(F.min("landed_at").alias("landed_at"))
    turn = Window.partitionBy("trade_date").orderBy("landed_at", "source_file")
    files = landed.join(states.select("trade_date", "source_file").distinct(), ["trade_date", "source_file"], "left_semi").select(
        "trade_date", "source_file", "landed_at", F.row_number().over(turn).alias("turn"), F.lead("landed_at").over(turn).alias("replaced_at")
    )
    own = Window.partitionBy(*STOCK_SESSION).orderBy("turn")
    values = F.struct(*HISTORY_METRICS)
    same = (F.lag("turn").over(own) == F.col("turn") - 1) & F.lag(values).over(own).eqNullSafe(values)
    marked = states.join(F.broadcast(files), ["trade_date", "source_file"]).withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("int"))
    numbered = marked.withColumn("version", F.sum("begins").over(own).cast("int"))
    first = F.min(F.struct("turn", *HISTORY_METRICS, "source_file", "landed_at"))
    versions = numbered.groupBy(*STOCK_SESSION, "version").agg(first.alias("first"), F.max(F.struct("turn", "replaced_at")).alias("last"))
    return versions.select(
        *STOCK_SESSION, "version", *[f"first.{c}" for c in [*HISTORY_METRICS, "source_file"]],
        F.col("first.landed_at").alias("valid_from"), F.col("last.replaced_at").alias("valid_to"),
    )


def history_known_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The premium history as it was known at ``moment``, for back-tests that must not see later corrections."""
    known = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return versions.where(known).select(*HISTORY_COLUMNS)

"""Screen each report file as it lands and keep the stored picks current.

A file's picks for a side replace that session and side's stored picks; a side
with no picks leaves older picks in place.  Within a batch, the latest landed
file of a session that gave picks for a side wins.  Stored picks are Parquet
partitioned by ``side`` and ``trade_date`` and overwritten by partition, so a
retried batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollsight.plans.screener import TOP_N, candidates_from_stf, picks_from_candidates
from rollsight.plans.premium import landed_rows
from rollsight.plans.store import path_exists
from rollsight.streaming.landing import batch_reports, landed_stream

STREAM_PICK_COLUMNS = [
    "trade_date", "side", "rank", "TckrSymb", "score", "price_chg_pct", "turnover_cr",
    "combined_oi_change", "oi_change_pct", "source_file",
]


def latest_file_picks(rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per (session, side): the picks of the latest landed file that gave picks for it."""
    stf = rows.where(F.col("FinInstrmTp") == "STF")
    keys = ["trade_date", "source_file"]
    cands = candidates_from_stf(stf, keys=[*keys, "TckrSymb"])
    picks = picks_from_candidates(cands, n, group=keys)
    landed = rows.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    producers = picks.select("trade_date", "side", "source_file").distinct().join(F.broadcast(landed), "source_file")
    winners = producers.groupBy("trade_date", "side").agg(
        F.max(F.struct("landed_at", "source_file")).getField("source_file").alias("source_file")
    )
    return picks.join(F.broadcast(winners), ["trade_date", "side", "source_file"], "left_semi").select(
        *STREAM_PICK_COLUMNS
    )


def picks_batch(path: str, n: int = TOP_N):
    """The ``foreachBatch`` function that replaces the stored picks of the batch's sessions and sides."""

    def run(batch: DataFrame, batch_id: int) -> None:
        """Screen the batch's files and overwrite the (side, session) partitions they give picks for."""
        picks = latest_file_picks(landed_rows(batch_reports(batch)), n)
        (
            picks.repartition("side", "trade_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("side", "trade_date")
            .parquet(path)
        )

    return run


PICKS_STORE_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("TckrSymb", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("price_chg_pct", T.DoubleType()),
        T.StructField("turnover_cr", T.DoubleType()),
        T.StructField("combined_oi_change", T.LongType()),
        T.StructField("oi_change_pct", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("trade_date", T.DateType()),
    ]
)


def read_picks_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored stream picks as rows (none before the first write)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], PICKS_STORE_SCHEMA).select(*STREAM_PICK_COLUMNS)
    return spark.read.schema(PICKS_STORE_SCHEMA).parquet(path).select(*STREAM_PICK_COLUMNS)


def start_picks_stream(spark: SparkSession, landing: str, path: str, checkpoint: str, schema=None,
                       fmt: str = "parquet", files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the picks stream over ``landing`` (whole files per batch, oldest first)."""
    stream = landed_stream(spark, landing, schema, fmt, files_per_trigger)
    return (
        stream.writeStream.foreachBatch(picks_batch(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_picks_stream(spark: SparkSession, landing: str, path: str, checkpoint: str, schema=None,
                     fmt: str = "parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Drain everything landed so far and return the stored picks."""
    q = start_picks_stream(spark, landing, path, checkpoint, schema, fmt, files_per_trigger)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return read_picks_store(spark, path)

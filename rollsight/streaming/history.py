"""Keep the premium history current as report files land.

Files are read with a file stream source (oldest modification time first),
each micro-batch holding whole files.  ``foreachBatch`` applies the
one-landing-at-a-time rule to the batch: per session, the first landed file
that yields stock-futures rows is added unless the session is stored already;
a stored session never changes, and a late file for an unseen session is
added whenever it lands (there is no watermark, which would drop it).

Progress lives in the stream checkpoint.  A batch that is retried after a
failure ignores the sessions that it added the first time, recomputes
them and rewrites the same partitions, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollsight.plans.premium import first_landed_rows, landed_rows
from rollsight.plans.store import HistoryStore
from rollsight.schemas import HISTORY_COLUMNS
from rollsight.streaming.landing import batch_reports, landed_stream


def history_batch(store: HistoryStore, stream: str = ""):
    """The ``foreachBatch`` function that adds a batch's new sessions to ``store``.

    ``stream`` tells apart the batches of different streams into one store.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        """Add the batch's new sessions; a retry of the same batch rewrites the same partitions."""
        name = f"{stream}#{batch_id}"
        rows = landed_rows(batch_reports(batch)).persist()
        try:
            added = first_landed_rows(rows, store.session_dates(except_batch=name)).persist()
            try:
                sessions = added.select("trade_date", "source_file").distinct()
                if not sessions.isEmpty():
                    store.add(added.select(*HISTORY_COLUMNS), sessions, name)
            finally:
                added.unpersist()
        finally:
            rows.unpersist()

    return run


def start_history_stream(
    spark: SparkSession,
    landing: str,
    store: HistoryStore,
    checkpoint: str,
    schema=None,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``landing`` (see :func:`rollsight.streaming.landing.landed_stream`)."""
    stream = landed_stream(spark, landing, schema, fmt, files_per_trigger)
    writer = stream.writeStream.foreachBatch(history_batch(store, checkpoint)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_history_stream(spark: SparkSession, landing: str, store: HistoryStore, checkpoint: str, schema=None,
                       fmt: str = "parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Drain everything landed so far and return the stored history rows."""
    q = start_history_stream(spark, landing, store, checkpoint, schema, fmt, files_per_trigger)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return store.rows()

"""Spark session settings and the shared working folder of a run.

Jobs that must write intermediate tables (stream state, a round-tripped
document, a refresh warehouse when none is given) put them under the folder
the cluster names in ``spark.checkpoint.dir``; it is read from the session and
set only where it is unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``); local runs without one get a temporary folder."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="rollsight-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/rollsight-{label}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder now: each later use reads it, and lost executors don't repeat the work."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def build_session(master: str | None = None, app: str = "rollsight", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    On a cluster, leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (AQE coalesces small ones at run time).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    shared_folder(spark)
    return spark

"""Intermediate tables, bounded samples and size-checked joins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollsight.session import run_folder

BROADCAST_ROWS = 1_000_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder: computed once, safe when executors are lost."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that are built and run inside give back the disk of their shuffles as soon as they end, so run each only once."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows; else unmarked, for a shuffled join."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def bounded_sample(df: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each group, all with different keys, or one for every key of smaller groups.

    Keys are chosen by a hash, so they are always the same for the same table.  A group's rate comes from the number of its
    different keys, so copies neither swell the sample nor crowd out other keys.  One pass over hashes of the keys
    sets the rates; rows not chosen are never moved.
    """
    keys = df.where(F.col(group).isNotNull()).select(F.col(group).alias("part"), F.xxhash64(key).alias("hash")).distinct()
    rates = [(r["part"], min(1.0, size / r["count"])) for r in keys.groupBy("part").count().collect()]
    spot = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / F.lit(1e6)
    chosen = F.lit(False)
    for value, rate in rates:
        chosen = chosen | ((F.col(group) == F.lit(value)) & (spot < F.lit(rate)))
    return df.where(chosen).dropDuplicates([group, key])


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows."""
    return spark.createDataFrame([], schema)

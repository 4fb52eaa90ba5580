"""External scanner picks: one row per scanned day with a list of picked stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollsight.functions.dates import date_from_compact
from rollsight.schemas import SCANNER_PICK


def read_scanner(days: DataFrame) -> DataFrame:
    """One row per list element, repeats kept: ``scan_date, item, symbol, mcap, sector``."""
    flat = days.select(
        date_from_compact(F.col("scan_date")).alias("scan_date"),
        F.posexplode(F.col("picks")).alias("pos", "p"),
    )
    return flat.select(
        "scan_date",
        (F.col("pos") + 1).cast("int").alias("item"),
        F.col("p.symbol").alias("symbol"),
        F.col("p.mcap").cast("bigint").alias("mcap"),
        F.col("p.sector").alias("sector"),
    )


def read_scanner_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the scanner's JSON document ``{dates, picks: {yyyyMMdd: [...]}}`` as ``scanner_days``.

    The schema is given explicitly: inference would make one field per date.
    """
    schema = T.StructType(
        [
            T.StructField("dates", T.ArrayType(T.StringType())),
            T.StructField("picks", T.MapType(T.StringType(), T.ArrayType(SCANNER_PICK))),
        ]
    )
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.explode("picks").alias("scan_date", "picks"))

"""Column names and types shared by readers, jobs and writers."""

from __future__ import annotations

from pyspark.sql import types as T

# Report columns the analytics read, with the types they are cast to.
REPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("TradDt", T.DateType()),
    ("FinInstrmTp", T.StringType()),
    ("TckrSymb", T.StringType()),
    ("XpryDt", T.DateType()),
    ("FinInstrmNm", T.StringType()),
    ("ClsPric", T.DoubleType()),
    ("PrvsClsgPric", T.DoubleType()),
    ("UndrlygPric", T.DoubleType()),
    ("OpnIntrst", T.LongType()),
    ("ChngInOpnIntrst", T.LongType()),
    ("TtlTrfVal", T.DoubleType()),
]
REPORT_NAMES = [n for n, _ in REPORT_COLUMNS]
DOUBLE_REPORT_COLUMNS = [n for n, t in REPORT_COLUMNS if isinstance(t, T.DoubleType)]

# Columns without which a row names no contract; any other missing column reads as NULL.
KEY_COLUMNS = ["FinInstrmTp", "TckrSymb", "XpryDt"]

# Instrument type of a stock future.
STOCK_FUTURE = "STF"

# Long premium history, one row per (session, symbol).
HISTORY_METRICS = ["current_px", "next_current", "far_next"]
HISTORY_COLUMNS = ["trade_date", "TckrSymb", *HISTORY_METRICS]
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("TckrSymb", T.StringType()),
        T.StructField("current_px", T.DoubleType()),
        T.StructField("next_current", T.DoubleType()),
        T.StructField("far_next", T.DoubleType()),
    ]
)

# One pick, in the column order of the stored pick files.
PICK_FIELDS: list[tuple[str, T.DataType]] = [
    ("rank", T.IntegerType()),
    ("TckrSymb", T.StringType()),
    ("score", T.DoubleType()),
    ("price_chg_pct", T.DoubleType()),
    ("ClsPric", T.DoubleType()),
    ("UndrlygPric", T.DoubleType()),
    ("futures_premium_pct", T.DoubleType()),
    ("turnover_cr", T.DoubleType()),
    ("combined_oi_change", T.LongType()),
    ("oi_change_pct", T.DoubleType()),
    ("XpryDt", T.StringType()),
    ("TradDt", T.StringType()),
]
PICK_COLUMNS = [n for n, _ in PICK_FIELDS]
PICK_STRUCT = T.StructType([T.StructField(n, t) for n, t in PICK_FIELDS])

# The picks bundle document: dates, and per side a map from yyyyMMdd to records.
BUNDLE_SCHEMA = T.StructType(
    [
        T.StructField("dates", T.ArrayType(T.StringType())),
        T.StructField("picks", T.MapType(T.StringType(), T.ArrayType(PICK_STRUCT))),
        T.StructField("short_picks", T.MapType(T.StringType(), T.ArrayType(PICK_STRUCT))),
    ]
)

# External scanner picks.
SCANNER_PICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("mcap", T.LongType()),
        T.StructField("sector", T.StringType()),
    ]
)

SIDES = ("long", "short")

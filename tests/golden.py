"""A small invented session with hand-checked answers.

Every row below is made up for the tests.  Symbols AAA..EEE each exercise one
rule: rows out of order and a fourth expiry (AAA), no third expiry and ties
(BBB, CCC), a zero close on the second expiry (CCC), a zero previous close on
the front month (DDD), a fall that rounds to zero and a zero spot price (EEE).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

SESSION_FILE = "BhavCopy_NSE_FO_0_0_0_20260409_F_0000.csv"
SESSION = dt.date(2026, 4, 9)

COLUMNS = [
    ("TradDt", T.DateType()), ("FinInstrmTp", T.StringType()), ("TckrSymb", T.StringType()),
    ("XpryDt", T.DateType()), ("FinInstrmNm", T.StringType()), ("ClsPric", T.DoubleType()),
    ("PrvsClsgPric", T.DoubleType()), ("UndrlygPric", T.DoubleType()), ("OpnIntrst", T.LongType()),
    ("ChngInOpnIntrst", T.LongType()), ("TtlTrfVal", T.DoubleType()),
]
SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


RAW = [
    ("STF", "AAA", "2026-05-26", "AAA26MAYFUT", 103.02, 101, 101, 550, 50, 100000000),
    ("STF", "AAA", "2026-04-28", "AAA26APRFUT", 102, 100, 101, 1100, 100, 500000000),
    ("STF", "AAA", "2026-06-30", "AAA26JUNFUT", 102.5, 102, 101, 300, 0, 10000000),
    ("STF", "AAA", "2026-07-28", "AAA26JULFUT", 104, 103, 101, 250, 50, 1000000),
    ("STF", "BBB", "2026-04-28", "BBB26APRFUT", 196, 200, 197, 2300, 300, 900000000),
    ("STF", "BBB", "2026-05-26", "BBB26MAYFUT", 195, 199, 197, 400, -100, 50000000),
    ("STF", "CCC", "2026-04-28", "CCC26APRFUT", 49, 50, 49.5, 200, 200, 900000000),
    ("STF", "CCC", "2026-05-26", "CCC26MAYFUT", 0, 50, 49.5, 0, 0, 0),
    ("STF", "CCC", "2026-06-30", "CCC26JUNFUT", 50, 51, 49.5, 0, 0, 0),
    ("STF", "DDD", "2026-04-28", "DDD26APRFUT", 80, 0, 80, 100, 100, 700000000),
    ("STF", "DDD", "2026-05-26", "DDD26MAYFUT", 82, 81, 80, 100, 10, 20000000),
    ("STF", "EEE", "2026-04-28", "EEE26APRFUT", 9999.9, 10000, 0, 900, -100, 200000000),
    ("STO", "AAA", "2026-04-28", "AAA26APR100CE", 3, 2, 101, 9000, 9000, 990000000),
]


def rows(source_file: str = SESSION_FILE, landed: dt.datetime | None = None, trade_date: dt.date = SESSION):
    landed = landed or dt.datetime(2026, 4, 9, 18, 30)
    out = []
    for tp, sym, xp, nm, cls, prev, spot, oi, chg, val in RAW:
        out.append((trade_date, tp, sym, _d(xp), nm, float(cls), float(prev), float(spot), int(oi), int(chg),
                    float(val), source_file, landed))
    return out


def reports(spark: SparkSession, extra_rows: list | None = None):
    return spark.createDataFrame(rows() + (extra_rows or []), SCHEMA)


HISTORY = {
    "AAA": (102.0, 1.0, -0.5),
    "BBB": (196.0, -0.51, None),
    "CCC": (49.0, None, None),
    "DDD": (80.0, 2.5, None),
    "EEE": (9999.9, None, None),
}

LONG_PICKS = [
    (1, "AAA", 75.0, 2.0, 0.99, 50.0, 200, 10.0),
    (2, "BBB", 65.0, -2.0, -0.51, 90.0, 200, 8.0),
    (3, "CCC", 65.0, -2.0, -1.01, 90.0, 200, None),
    (4, "EEE", 45.0, 0.0, None, 20.0, -100, -10.0),
]
SHORT_PICKS = [
    (1, "BBB", 75.0, -2.0, -0.51, 90.0, 200, 8.0),
    (2, "CCC", 75.0, -2.0, -1.01, 90.0, 200, None),
]

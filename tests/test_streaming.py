"""The history and picks streams: restart from the checkpoint and equal the batch result."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rollsight.plans import screener
from rollsight.streaming.picks import run_picks_stream
from tests import golden
from tests.sqlcheck import spark_rows


def _land(spark, landing, name, rows, t):
    """Write one landed file (a folder with one Parquet part) and set its modification time."""
    target = os.path.join(landing, name)
    spark.createDataFrame(rows, golden.SCHEMA).coalesce(1).write.parquet(target)
    for f in os.listdir(target):
        os.utime(os.path.join(target, f), (t, t))


def _files():
    """Four files in landing order: a session, a late backfill, a re-issue, an undated copy."""
    d9 = golden.rows("BhavCopy_NSE_FO_0_0_0_20260409_F_0000.csv", dt.datetime(2026, 4, 9, 18))
    d8 = golden.rows("BhavCopy_NSE_FO_0_0_0_20260408_F_0000.csv", dt.datetime(2026, 4, 10, 9), dt.date(2026, 4, 8))
    d9b = [r[:5] + (r[5] + 1.0,) + r[6:] for r in
           golden.rows("BhavCopy_NSE_FO_0_0_0_20260409_F_0001.csv", dt.datetime(2026, 4, 10, 18))]
    latest = golden.rows("BhavCopy_NSE_FO_latest.csv", dt.datetime(2026, 4, 11, 18))
    return [("f1", d9), ("f2", d8), ("f3", d9b), ("f4", latest)]


def test_picks_stream_keeps_latest_landed_file(spark, scratch):
    landing = str(scratch / "landing")
    os.makedirs(landing)
    for i, (name, rows) in enumerate(_files()):
        _land(spark, landing, name, rows, 1_700_000_000 + i * 60)
    got = run_picks_stream(spark, landing, str(scratch / "picks"), str(scratch / "ckpt"), golden.SCHEMA,
                           files_per_trigger=2)
    files = {(r["trade_date"], r["side"]): r["source_file"] for r in got.collect()}
    assert files[(dt.date(2026, 4, 9), "long")] == "BhavCopy_NSE_FO_0_0_0_20260409_F_0001.csv"
    assert files[(dt.date(2026, 4, 8), "long")] == "BhavCopy_NSE_FO_0_0_0_20260408_F_0000.csv"
    reissued = [r for r in _files()[2][1]]
    want = screener.daily_picks(spark.createDataFrame(reissued, golden.SCHEMA)).select("side", "rank", "TckrSymb")
    mine = got.where(F.col("trade_date") == dt.date(2026, 4, 9)).select("side", "rank", "TckrSymb")
    assert spark_rows(mine) == spark_rows(want)

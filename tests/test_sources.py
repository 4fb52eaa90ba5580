"""Readers and writers: CSV by header name, archives, wide history, bundle, pick files."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from rollsight.plans import premium
from rollsight.sources import reports
from rollsight.sources.history import stored_sessions, wide_to_long
from tests import golden
from tests.sqlcheck import spark_rows

HEADER = ["TradDt", "FinInstrmTp", "TckrSymb", "XpryDt", "FinInstrmNm", "ClsPric", "PrvsClsgPric", "UndrlygPric",
          "OpnIntrst", "ChngInOpnIntrst", "TtlTrfVal"]


def _csv(cols, rows) -> str:
    lines = [",".join(cols)]
    for r in rows:
        lines.append(",".join("" if r[c] is None else str(r[c]) for c in cols))
    return "\n".join(lines) + "\n"


def _golden_dicts():
    out = []
    for r in golden.rows():
        out.append(dict(zip(HEADER, [str(x) if isinstance(x, dt.date) else x for x in r[:11]])))
    return out


def test_csv_reader_binds_by_name(spark, scratch: Path):
    rows = _golden_dicts()
    shuffled = list(reversed(HEADER)) + ["Rmks"]
    for r in rows:
        r["Rmks"] = "x"
    (scratch / "BhavCopy_NSE_FO_0_0_0_20260409_F_0000.csv").write_text(_csv(HEADER, rows))
    (scratch / "BhavCopy_NSE_FO_0_0_0_20260410_F_0000.csv").write_text(_csv(shuffled, rows))
    (scratch / "BhavCopy_NSE_FO_latest.csv").write_text(_csv(HEADER, rows))
    got = reports.read_landed_reports(spark, str(scratch))
    days = {r[0] for r in got.select("trade_date").distinct().collect()}
    assert days == {dt.date(2026, 4, 9), dt.date(2026, 4, 10)}
    by_day = [premium.premium_history(got.withColumn("source_file", F.col("source_file"))).where(
        F.col("trade_date") == d).select("TckrSymb", "current_px", "next_current", "far_next") for d in days]
    assert spark_rows(by_day[0]) == spark_rows(by_day[1])


def test_every_landed_report_is_read_or_named_with_a_reason(spark, scratch: Path):
    rows = _golden_dicts()
    name = "BhavCopy_NSE_FO_0_0_0_{}.csv".format
    no_turnover = [c for c in HEADER if c != "TtlTrfVal"]
    quoted = _csv(HEADER, rows).replace(",".join(HEADER), ",".join(f'"{c}"' for c in HEADER), 1)
    (scratch / name("20260407_F_0000")).write_text(quoted)
    (scratch / name("20260408_F_0000")).write_text(_csv(no_turnover, rows))
    (scratch / name("20260409_F_0000")).write_text(_csv(HEADER, rows))
    (scratch / name("20260409_F_0001")).write_text(_csv([c for c in HEADER if c != "TckrSymb"], rows))
    (scratch / name("20260410_F_0000")).write_text("")
    (scratch / "BhavCopy_NSE_FO_latest.csv").write_text(_csv(HEADER, rows))
    got = reports.read_landed_reports(spark, str(scratch))
    counts = {r["trade_date"].day: (r["n"], r["turnovers"]) for r in got.groupBy("trade_date").agg(
        F.count("*").alias("n"), F.count("TtlTrfVal").alias("turnovers")).collect()}
    assert {day: n for day, (n, _) in counts.items()} == {7: len(rows), 8: len(rows), 9: len(rows)}
    assert counts[8][1] == 0 and counts[7][1] == counts[9][1] > 0
    unread = reports.landed_files(spark, str(scratch)).where("reason IS NOT NULL").collect()
    assert {r["source_file"]: r["reason"] for r in unread} == {
        name("20260409_F_0001"): reports.NO_KEY_COLUMNS,
        name("20260410_F_0000"): reports.NO_KEY_COLUMNS,
        "BhavCopy_NSE_FO_latest.csv": reports.UNDATED,
    }


def test_empty_report_file_is_unreadable_not_missing(spark, scratch: Path):
    from rollsight.plans.coverage import listing_of, report_coverage

    (scratch / "BhavCopy_NSE_FO_0_0_0_20260409_F_0000.csv").write_text("")
    assert [r["status"] for r in report_coverage(listing_of(spark, str(scratch))).collect()] == ["unreadable"]


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for n, text in members.items():
            zf.writestr(n, text)
    return buf.getvalue()


def test_wide_long_round_trip(spark, sf001):
    wide = spark.read.parquet(f"{sf001}/premium_db.parquet")
    long1 = wide_to_long(wide)
    again = wide_to_long(premium.to_wide(long1, stored_sessions(wide)))
    assert spark_rows(long1) == spark_rows(again)
    assert stored_sessions(premium.to_wide(long1, stored_sessions(wide))) == stored_sessions(wide)


def test_select_sessions(spark):
    from rollsight.sources.reports import report_rows, select_sessions

    extra = golden.rows("BhavCopy_NSE_FO_0_0_0_20260408_F_0000.csv", trade_date=dt.date(2026, 4, 8))
    rows = report_rows(golden.reports(spark, extra))
    def days(df):
        return sorted({r[0] for r in df.select("trade_date").distinct().collect()})

    assert days(select_sessions(rows, "all")) == [dt.date(2026, 4, 8), dt.date(2026, 4, 9)]
    assert days(select_sessions(rows, "latest")) == [dt.date(2026, 4, 9)]
    assert days(select_sessions(rows, "20260408")) == [dt.date(2026, 4, 8)]
    assert days(select_sessions(rows, "20260101")) == []


def test_coverage_window_can_be_given(spark):
    from rollsight.plans.coverage import report_coverage

    files = spark.createDataFrame(
        [("r/BhavCopy_NSE_FO_0_0_0_20260105_F_0000.csv", 10, None), ("r/FO07JAN2026BHAV.CSV.ZIP", 0, None),
         ("r/fo09jan2026bhav.csv.zip", 5, None), ("r/fo30FEB2026bhav.csv.zip", 5, None)],
        "path string, size_bytes long, modified_at timestamp",
    )
    got = {r["trade_date"]: r["status"] for r in report_coverage(files, "2026-01-02", "2026-01-12").collect()}
    assert got == {
        dt.date(2026, 1, 2): "missing", dt.date(2026, 1, 5): "present", dt.date(2026, 1, 6): "missing",
        dt.date(2026, 1, 7): "unreadable", dt.date(2026, 1, 8): "missing", dt.date(2026, 1, 9): "present",
        dt.date(2026, 1, 12): "missing",
    }


def test_select_sessions_impossible_date(spark):
    from rollsight.sources.reports import report_rows, select_sessions

    assert select_sessions(report_rows(golden.reports(spark)), "20260230").count() == 0


def _archive_of(lines: str, name: str = "report.csv") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as zf:
        zf.writestr(name, lines)
    return out.getvalue()

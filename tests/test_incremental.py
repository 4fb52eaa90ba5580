"""Laws of the incremental history: reruns, split runs, arrival order and the refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollsight.plans import premium
from rollsight.plans.refresh import refresh
from rollsight.sources.history import stored_sessions
from tests.sqlcheck import spark_rows


def _tables(spark, folder):
    return (spark.read.parquet(f"{folder}/premium_db.parquet"), spark.read.parquet(f"{folder}/fo_reports.parquet"))


def test_rerun_on_output_changes_nothing(spark, sf001):
    wide, reports = _tables(spark, sf001)
    once = premium.update_history(wide, reports)
    sessions = sorted(set(stored_sessions(wide)) | {r[0] for r in once.select("trade_date").distinct().collect()})
    twice = premium.update_history(premium.to_wide(once, sessions), reports)
    assert spark_rows(once) == spark_rows(twice)


def test_split_runs_equal_one_run(spark, sf001):
    wide, reports = _tables(spark, sf001)
    whole = premium.update_history(wide, reports)
    cut = "20260215"
    early = reports.where(F.regexp_extract("source_file", r"(\d{8})", 1) < cut)
    late_first = reports.where(F.regexp_extract("source_file", r"(\d{8})", 1) >= cut)
    step1 = premium.update_history(wide, late_first)
    s1 = sorted(set(stored_sessions(wide)) | {r[0] for r in step1.select("trade_date").distinct().collect()})
    step2 = premium.update_history(premium.to_wide(step1, s1), early)
    assert spark_rows(step2) == spark_rows(whole)


def test_by_arrival_first_landed_file_wins(spark, sf001):
    wide, reports = _tables(spark, sf001)
    arrival = premium.history_by_arrival(wide, reports)
    picked = {r["trade_date"]: r["source_file"] for r in arrival.select("trade_date", "source_file").distinct().collect()}
    corrected = [d for d, f in picked.items() if f and f.endswith("_F_0000.csv") and str(d) == "2026-03-25"]
    assert corrected, "the first landed file of a re-issued session is kept"


def test_refresh_twice_adds_nothing_the_second_time(spark, sf001, scratch):
    wide, reports = _tables(spark, sf001)
    first = refresh(spark, reports, wide, str(scratch / "wh"))
    second = refresh(spark, reports, wide, str(scratch / "wh"))
    assert first.sessions_added > 0 and second.sessions_added == 0
    assert first.history_rows == second.history_rows
    assert (first.long_rows, first.short_rows, first.bundle_dates) == (
        second.long_rows, second.short_rows, second.bundle_dates)


def test_refresh_stops_at_the_first_failing_stage(spark, sf001, scratch, monkeypatch):
    import os

    import pytest

    from rollsight.plans import refresh as refresh_module

    def broken(*args, **kwargs):
        raise RuntimeError("screen failed")

    monkeypatch.setattr(refresh_module, "daily_picks", broken)
    wide, reports = _tables(spark, sf001)
    target = scratch / "wh"
    with pytest.raises(RuntimeError, match="screen failed"):
        refresh(spark, reports, wide, str(target))
    assert os.path.isdir(target / "history" / "rows")
    assert not os.path.exists(target / "picks") and not os.path.exists(target / "bundle")


def test_input_order_and_partitioning_do_not_matter(spark, odd):
    from rollsight.plans import screener

    reports = spark.read.parquet(f"{odd}/fo_reports.parquet")
    shuffled = reports.repartition(13).orderBy(F.rand(7)).repartition(5)
    for fn in (premium.premium_history, premium.premium_snapshot, screener.daily_picks, screener.build_up_scores):
        assert spark_rows(fn(reports)) == spark_rows(fn(shuffled)), fn.__name__

"""Physical plans: Python only where archives are opened, bounded windows, pruned scans."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from rollsight import catalog
from rollsight.plans import jobs, premium, screener


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _history(spark, folder):
    """The history before it is written."""
    return premium.premium_history(catalog.read_table(spark, folder, catalog.REPORTS))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_no_python_in_report_jobs(spark, sf001):
    for name in ["premium_history", "premium_snapshot", "daily_picks", "build_up_scores", "premium_history_update",
                 "session_quality", "report_coverage", "picks_followthrough"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert not any(n in plan for n in PYTHON_NODES), name


def test_archives_are_expanded_in_arrow_batches(spark, sf001):
    assert "MapInArrow" in _plan(jobs.read_archives(spark, sf001))


def test_top_n_is_limited_before_the_shuffle(spark, sf001):
    # The expiry rank (<= 3) and the extremes (<= 10) cut each group map-side.
    for df in (_history(spark, sf001), jobs.premium_extremes(spark, sf001)):
        assert re.search(r"WindowGroupLimit .*Partial", _plan(df))


def test_windows_over_contracts_are_partitioned(spark, sf001):
    for name in ["premium_history", "daily_picks", "build_up_scores", "premium_snapshot", "expiry_ladder"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        # A window without partition keys prints an empty partition list: "Window [...], [], [...]".
        assert not re.search(r"Window \[.*\], \[\], \[", plan), name


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(_history(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        assert "Rmks" not in s and "OpnPric" not in s


def test_counting_file_choice_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(_history(spark, sf001))


def test_single_session_filter_reaches_the_scan(spark, sf001):
    text = _plan(screener.session_candidates(catalog.read_table(spark, sf001, catalog.REPORTS), "20260325"))
    assert "StringContains(source_file,20260325)" in text

"""Every query with a SQL statement of its result: Spark and DuckDB give the same rows."""

from __future__ import annotations

import pytest

from rollsight.plans import duckdb_sql, jobs
from tests.sqlcheck import assert_same

EXACT = [
    "read_reports", "report_quarantine", "session_files", "session_quality", "duplicate_contracts", "expiry_labels", "expiry_ladder",
    "combined_oi", "premium_history", "premium_snapshot", "premium_history_update", "premium_history_by_arrival",
    "stored_history_long", "new_sessions", "history_summary", "stored_history_drift", "symbol_lifespan",
    "build_up_candidates", "build_up_scores", "build_up_long", "build_up_short", "daily_picks", "build_up_latest",
    "build_up_for_date", "buildup_quadrants", "report_coverage", "coverage_summary", "missing_sessions",
    "preferred_archive", "archive_names", "download_window", "available_dates", "premium_bands",
    "premium_band_counts", "premium_extremes", "premium_quantiles_approx", "premium_grid", "premium_grid_search",
    "picks_view", "picks_dates", "pick_directions", "picks_summary", "pick_frequency", "picks_both_sides",
    "picks_followthrough", "picks_with_scanner", "read_stored_picks", "stored_pick_dates", "stored_picks_for_date",
    "read_bundle", "read_scanner", "scanner_view", "scanner_sector_mix", "refresh_all",
    "premium_change", "rollover_share",
]

# Queries whose odd-table run adds something the regular tables do not exercise.
ODD = [
    "read_reports", "report_quarantine", "session_quality", "duplicate_contracts", "premium_history", "premium_history_update",
    "premium_history_by_arrival", "build_up_scores", "daily_picks", "picks_followthrough", "read_stored_picks",
    "read_scanner", "scanner_sector_mix", "premium_change", "rollover_share",
]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(duckdb_sql, name.upper()))


@pytest.mark.parametrize("name", ODD)
def test_matches_sql_on_odd_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, getattr(duckdb_sql, name.upper()))


def test_stream_statements_equal_batch_statements(odd):
    from tests.sqlcheck import sql_rows

    hist = sql_rows(odd, duckdb_sql.STREAM_HISTORY)
    arrival = [r[:5] for r in sql_rows(odd, duckdb_sql.PREMIUM_HISTORY_BY_ARRIVAL)]
    assert sorted(hist, key=str) == sorted(arrival, key=str)

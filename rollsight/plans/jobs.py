"""Every job as a function of ``(spark, folder)``.

``folder`` holds the input tables as ``{folder}/{table}.parquet`` (see
:mod:`rollsight.catalog`).  Each function reads what it needs and returns the
result DataFrame without running it, so callers can write, show or explain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollsight.functions.numeric import oi_change_pct

from rollsight import catalog
from rollsight.operators import contracts
from rollsight.plans import backtest, bundle, continuity, coverage, futures, options, partners, premium, quality, refresh, rolls, screener, spreads, versions, views, volatility
from rollsight.plans.store import HistoryStore
from rollsight.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from rollsight.session import materialised, run_folder, shared_folder
from rollsight.sinks.writers import append_history, write_picks, write_snapshot
from rollsight.sources import archives as archive_source
from rollsight.sources.history import stored_sessions
from rollsight.sources import picks as picks_source
from rollsight.sources import reports as report_source
from rollsight.sources import scanner as scanner_source


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_table(spark, folder, catalog.REPORTS)


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_table(spark, folder, catalog.STORED_HISTORY)


def _updated(spark: SparkSession, folder: str) -> DataFrame:
    return premium.update_history(_wide(spark, folder), _reports(spark, folder))


def _picks(spark: SparkSession, folder: str) -> DataFrame:
    return screener.daily_picks(_reports(spark, folder))


# -- reports ------------------------------------------------------------------

def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Counting report rows with their session (see ``sources.reports``)."""
    return report_source.report_rows(_reports(spark, folder))


def report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows set aside, with the reason (undated or superseded file)."""
    return report_source.resolve_sessions(_reports(spark, folder)).quarantine


# -- premiums -----------------------------------------------------------------

def premium_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Long roll-premium history from all landed reports, written to ``out`` (a fresh shared folder by default)."""
    path = out or run_folder(spark, "history")
    append_history(premium.premium_history(_reports(spark, folder)), path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


def premium_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Three nearest contracts per session and stock, with premiums and position; the newest session is written to ``out`` as CSV."""
    snapshot = premium.premium_snapshot(_reports(spark, folder))
    write_snapshot(snapshot, out or run_folder(spark, "snapshot"))
    return snapshot


def premium_history_update(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The history store at ``store`` (by default a fresh one, begun from the stored wide file) with every report session it lacked."""
    history = HistoryStore(spark, store or run_folder(spark, "history"))
    history.initialise_from_wide(_wide(spark, folder))
    history.extend(_reports(spark, folder))
    return history.rows()


def premium_history_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """History as one-file-at-a-time runs in landing order leave it."""
    return premium.history_by_arrival(_wide(spark, folder), _reports(spark, folder))


def premium_history_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The updated history as the wide file, newest session first."""
    updated = materialised(_updated(spark, folder))
    sessions = {*stored_sessions(_wide(spark, folder)), *(r[0] for r in updated.select("trade_date").distinct().collect())}
    return premium.to_wide(updated, sorted(sessions))


def stored_history_long(spark: SparkSession, folder: str) -> DataFrame:
    """The stored wide history as long rows."""
    return premium.stored_long(_wide(spark, folder))


def new_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Report sessions the stored history does not hold yet."""
    return premium.new_sessions(_wide(spark, folder), _reports(spark, folder))


def history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-line summary of the updated history."""
    return premium.history_summary(_updated(spark, folder))


def stored_history_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored against fresh values where stored sessions also have reports."""
    return premium.history_drift(_wide(spark, folder), _reports(spark, folder))


def symbol_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """First and last session of each stock in the updated history."""
    return premium.symbol_lifespan(materialised(_updated(spark, folder)))


# -- screen -------------------------------------------------------------------

def build_up_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid front-month stock futures per session with raw metrics."""
    return screener.build_up_candidates(_reports(spark, folder))


def build_up_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides' ranks and scores for every candidate."""
    return screener.build_up_scores(_reports(spark, folder))


def build_up_long(spark: SparkSession, folder: str) -> DataFrame:
    """Top five long build-up stocks per session."""
    return screener.side_picks(_reports(spark, folder), "long")


def build_up_short(spark: SparkSession, folder: str) -> DataFrame:
    """Top five short build-up stocks per session."""
    return screener.side_picks(_reports(spark, folder), "short")


def daily_picks(spark: SparkSession, folder: str, out: str | None = None, n: int = screener.TOP_N) -> DataFrame:
    """Both sides' ``n`` best picks for every session, written to ``out`` as one CSV for each session and side."""
    picks = materialised(screener.daily_picks(_reports(spark, folder), n))
    write_picks(picks, out or run_folder(spark, "picks"))
    return picks


def build_up_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides for the newest landed session."""
    return screener.build_up_latest(_reports(spark, folder))


def build_up_for_date(spark: SparkSession, folder: str, date: str = "20260325") -> DataFrame:
    """Both sides for one chosen session (``yyyyMMdd``)."""
    return screener.build_up_for_date(_reports(spark, folder), date)


def buildup_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Price/OI quadrant of every candidate."""
    return screener.buildup_quadrants(_reports(spark, folder))


def oi_buildup_history(spark: SparkSession, folder: str) -> DataFrame:
    """Quadrants of every stock over all sessions as a full grid, for a heat map."""
    return screener.buildup_grid(buildup_quadrants(spark, folder))


def build_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of sessions that a stock spent in the same quadrant."""
    return screener.buildup_runs(buildup_quadrants(spark, folder))


def expiry_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock-futures row numbered by expiry within its session and symbol."""
    return contracts.expiry_ladder(report_source.stock_future_rows(_reports(spark, folder)))


def combined_oi(spark: SparkSession, folder: str) -> DataFrame:
    """Open interest summed over all expiries per session and stock."""
    totals = contracts.combined_open_interest(report_source.stock_future_rows(_reports(spark, folder)))
    return totals.withColumn("oi_change_pct", oi_change_pct(F.col("combined_oi_change"), F.col("combined_prev_oi")))


# -- quality ------------------------------------------------------------------

def session_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: the counting file and how many files claimed the session."""
    return quality.session_files(_reports(spark, folder))


def session_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: row counts and counts of each known flaw."""
    return quality.session_quality(_reports(spark, folder))


def duplicate_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-futures contracts listed more than once in a session."""
    return quality.duplicate_contracts(_reports(spark, folder))


def expiry_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock-futures expiry in each date spelling."""
    return quality.expiry_labels(_reports(spark, folder))


# -- coverage -----------------------------------------------------------------

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_table(spark, folder, catalog.REPORT_FILES)


def report_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every weekday between the first and last landed session."""
    return coverage.report_coverage(_files(spark, folder))


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of weekdays checked, present, missing and unreadable."""
    return coverage.coverage_summary(report_coverage(spark, folder))


def missing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays without a usable report file."""
    return coverage.missing_sessions(report_coverage(spark, folder))


def preferred_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One usable archive per session, legacy style first."""
    return coverage.preferred_archive(_files(spark, folder))


def archive_names(spark: SparkSession, folder: str) -> DataFrame:
    """Published archive names of every weekday of the audited window."""
    return coverage.archive_names(_files(spark, folder))


def download_window(spark: SparkSession, folder: str) -> DataFrame:
    """The default download window and which of its weekdays are on disk."""
    return coverage.download_window(_files(spark, folder))


# -- history views --------------------------------------------------------------

def available_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the updated history, newest first."""
    return views.available_dates(_updated(spark, folder))


def premium_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Colour band of every roll premium of the updated history."""
    return views.premium_bands(_updated(spark, folder))


def premium_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, stocks in each band of the near roll premium."""
    return views.premium_band_counts(_updated(spark, folder))


def premium_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, the ten richest and ten cheapest near roll premiums."""
    return views.premium_extremes(_updated(spark, folder))


def premium_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, approximate quartiles of the near roll premium."""
    return views.premium_quantiles_approx(_updated(spark, folder))


def premium_grid(spark: SparkSession, folder: str, days: int = views.GRID_DAYS, search: str = "", sort_by: str | None = None, descending: bool | None = None) -> DataFrame:
    """Every stored symbol against the newest sessions, in symbol order or sorted by a metric of the newest one."""
    return views.premium_grid(_updated(spark, folder), days, search, sort_by=sort_by, descending=descending)


def premium_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """The grid over five sessions, searched for 'kri', sorted by the newest near premium."""
    return views.premium_grid(
        _updated(spark, folder), days=5, search="  kri ",
        metrics=["next_current", "far_next"], sort_by="next_current",
    )


# -- picks views ----------------------------------------------------------------

def picks_view(spark: SparkSession, folder: str, date: str | None = None, side: str = "long") -> DataFrame:
    """One side's picks of one session (``yyyyMMdd``; by default the newest with picks) in rank order."""
    reports = _reports(spark, folder)
    picks = screener.picks_from_candidates(screener.session_candidates(reports, date)) if date else screener.newest_picks(reports)
    return views.picks_view(picks, date, side)


def picks_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The newest seven pick dates, with the sides that have picks."""
    return views.picks_dates(_picks(spark, folder))


def pick_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Direction classes of every pick."""
    return views.pick_directions(_picks(spark, folder))


def picks_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per side: sessions, picks, newest session and symbols."""
    return views.picks_summary(_picks(spark, folder))


def pick_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stock was picked on each side."""
    return views.pick_frequency(_picks(spark, folder))


def picks_both_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks on both lists in the same session."""
    return views.picks_both_sides(_picks(spark, folder))


def picks_followthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Next-session move of every pick's contract and its outcome."""
    reports = _reports(spark, folder)
    shared_folder(spark)
    # The candidates, the session list and the next closes all read this one
    # summary; a checkpoint makes the report scan happen once.
    summary = contracts.contract_summary(report_source.stock_future_rows(reports)).checkpoint(eager=True)
    picks = screener.picks_from_candidates(screener.candidates_from_summary(summary))
    return backtest.picks_followthrough(picks, summary=summary)


def picks_equity_curve(spark: SparkSession, folder: str, n: int = screener.TOP_N) -> DataFrame:
    """Growth of money that follows the picks from session to session, beside trading every candidate."""
    return backtest.picks_equity_curve(backtest.scored_with_gains(report_source.stock_future_rows(_reports(spark, folder))), n)


def screen_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the screen's ranks that fit the next session's gains best, for each side."""
    return backtest.screen_weight_fit(backtest.scored_with_gains(report_source.stock_future_rows(_reports(spark, folder))))


def picks_with_scanner(spark: SparkSession, folder: str) -> DataFrame:
    """Picks the external scanner listed the same day."""
    rows = scanner_source.read_scanner(catalog.read_table(spark, folder, catalog.SCANNER_DAYS))
    return views.picks_with_scanner(_picks(spark, folder), rows)


# -- stored picks, bundle, scanner ------------------------------------------------

def _stored_picks(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_table(spark, folder, catalog.STORED_PICKS)


def read_stored_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pick files as rows with side and session from each name."""
    return picks_source.read_stored_picks(_stored_picks(spark, folder))


def stored_pick_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of stored long-side pick files, newest first."""
    return picks_source.stored_pick_dates(_stored_picks(spark, folder))


def stored_picks_for_date(spark: SparkSession, folder: str, date: str = "20251211") -> DataFrame:
    """Stored long picks of one session, in rank order."""
    return picks_source.stored_picks_for_date(_stored_picks(spark, folder), date)


def picks_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The bundle document (one row) of every session's picks on both sides."""
    return bundle.picks_bundle(_picks(spark, folder))


def read_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Stored picks written as the bundle JSON and read back into rows."""
    rows = read_stored_picks(spark, folder)
    return bundle.bundle_round_trip(spark, rows, run_folder(spark, "bundle"))


def _scanner_days(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_table(spark, folder, catalog.SCANNER_DAYS)


def read_scanner(spark: SparkSession, folder: str) -> DataFrame:
    """External scanner picks, one row per day and listed stock."""
    return scanner_source.read_scanner(_scanner_days(spark, folder))


def scanner_view(spark: SparkSession, folder: str) -> DataFrame:
    """The newest scanner day's picks by market cap, largest first."""
    days = _scanner_days(spark, folder)
    return views.scanner_view(days, scanner_source.read_scanner(days))


def scanner_sector_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per scanned day and sector: entries, symbols, combined market cap."""
    return views.scanner_sector_mix(read_scanner(spark, folder))


# -- archives -------------------------------------------------------------------

def _expanded_archives(spark: SparkSession, folder: str) -> DataFrame:
    return archive_source.expand_archives(catalog.read_table(spark, folder, catalog.LANDED_ARCHIVES))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows of every readable current-style archive."""
    return archive_source.archive_rows(_expanded_archives(spark, folder))


def archive_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Archives that gave no rows, with the reason."""
    return archive_source.archive_quarantine(_expanded_archives(spark, folder))


def archive_backfill(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The updated history store plus archive sessions that neither it nor the stored file holds.

    Sessions already held are told by the archives' names, so only the others are expanded.
    """
    path = store or run_folder(spark, "history")
    premium_history_update(spark, folder, path)
    history = HistoryStore(spark, path)
    needed = archive_source.without_sessions(catalog.read_table(spark, folder, catalog.LANDED_ARCHIVES), history.session_dates())
    history.backfill(archive_source.archive_rows(archive_source.expand_archives(needed)))
    return history.rows()


# -- refresh --------------------------------------------------------------------

def refresh_all(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Run the scheduled refresh into ``warehouse`` (a fresh shared folder by default)."""
    target = warehouse or run_folder(spark, "warehouse")
    result = refresh.refresh(spark, _reports(spark, folder), _wide(spark, folder), target)
    return refresh.refresh_frame(spark, result)


# -- rolls ----------------------------------------------------------------------

def premium_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each stock's roll premiums since its previous session in the updated history."""
    return rolls.premium_change(_updated(spark, folder))


def premium_trend(spark: SparkSession, folder: str, sessions: int = 10) -> DataFrame:
    """Slope of each stock's near roll premium over the newest sessions of the updated history."""
    return rolls.premium_trend(_updated(spark, folder), sessions)


def rollover_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each stock's futures open interest beyond the front expiry, per session."""
    return rolls.rollover_share(report_source.stock_future_rows(_reports(spark, folder)))


# -- prices and options -----------------------------------------------------------

def continuous_futures(spark: SparkSession, folder: str) -> DataFrame:
    """One near-month price series for each stock, back-adjusted over changes of contract."""
    return futures.continuous_futures(report_source.stock_future_rows(_reports(spark, folder)))


def option_max_pain(spark: SparkSession, folder: str) -> DataFrame:
    """Put-call ratio and strike of least payout for each session, underlying and option expiry."""
    return options.option_max_pain(options.option_rows(_reports(spark, folder)))


def implied_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Every option row with the yearly volatility that its close implies."""
    return volatility.implied_volatility(_reports(spark, folder))


# -- checks, versions and pairs ---------------------------------------------------

def report_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts of each report that do not carry on from the report before."""
    return continuity.report_continuity(_reports(spark, folder))


def premium_history_versions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every version of the premium history, written to ``out`` (a fresh shared folder by default)."""
    found = versions.premium_history_versions(_reports(spark, folder))
    path = out or run_folder(spark, "history-versions")
    append_history(found, path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def spread_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Paper trades of calendar spreads whose roll premium was unusual."""
    return spreads.spread_backtest(report_source.stock_future_rows(_reports(spark, folder)))


def pair_partners(spark: SparkSession, folder: str) -> DataFrame:
    """For each stock, the five others whose futures follow it most closely."""
    return partners.pair_partners(screener.build_up_candidates(_reports(spark, folder)))

"""Dashboard views: the premium grid, picks and scanner lists, bands and breadth.

Every view is a DataFrame over the stored tables; lists that the dashboard
sorts carry an explicit ``position`` column so the order survives any writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollsight.functions.classify import direction, premium_band
from rollsight.functions.dates import compact_date
from rollsight.operators.positions import with_position
from rollsight.operators.ranking import top_n
from rollsight.schemas import HISTORY_METRICS
from rollsight.session import shared_folder

GRID_DAYS = 10
PICK_DATES = 7
QUANTILES = (0.25, 0.5, 0.75)
QUANTILE_ACCURACY = 10000  # sketch size: rank error at most n / 10000


def newest_sessions(history: DataFrame, days: int) -> list:
    """The newest ``days`` sessions (all when ``days`` is 0), collected: at most ``days`` dates."""
    dates = history.select("trade_date").distinct().orderBy(F.col("trade_date").desc())
    if days:
        dates = dates.limit(days)
    return [r[0] for r in dates.collect()]


def _symbol_filter(text: str) -> Column:
    needle = (text or "").strip().upper()
    if not needle:
        return F.lit(True)
    return F.upper(F.col("TckrSymb")).contains(F.lit(needle))


def premium_grid(
    history: DataFrame,
    days: int = GRID_DAYS,
    search: str = "",
    metrics: list[str] | None = None,
    sort_by: str | None = None,
    descending: bool | None = None,
) -> DataFrame:
    """Every symbol of the history against its newest ``days`` sessions.

    The sessions are chosen first, then the symbol search applies; a symbol
    keeps a row for every chosen session even without data there.  Default
    order is by symbol; ``sort_by`` names a metric of the newest chosen session,
    a missing value counting as 0, descending unless told otherwise.
    """
    metrics = metrics or list(HISTORY_METRICS)
    # The grid runs several small jobs over the history (session list, range
    # bounds, counts); a reliable checkpoint computes it once for all of them.
    shared_folder(history.sparkSession)
    history = history.select("trade_date", "TckrSymb", *metrics).checkpoint(eager=True)
    sessions = newest_sessions(history, days)
    symbols = history.select("TckrSymb").distinct().where(_symbol_filter(search))
    if not sessions:
        return symbols.limit(0).select(
            F.lit(None).cast("int").alias("position"), "TckrSymb",
            F.lit(None).cast("date").alias("trade_date"), *[F.lit(None).cast("double").alias(m) for m in metrics],
        )
    chosen = F.array(*[F.lit(d) for d in sessions])
    cells = symbols.select("TckrSymb", F.explode(chosen).alias("trade_date"))
    recent = history.where(F.col("trade_date").isin(*[F.lit(d) for d in sessions])).select(
        "trade_date", "TckrSymb", *metrics
    )
    grid = cells.join(recent, ["TckrSymb", "trade_date"], "left")
    if sort_by:
        newest = max(sessions)
        keyed = grid.groupBy("TckrSymb").agg(
            F.coalesce(F.max(F.when(F.col("trade_date") == F.lit(newest), F.col(sort_by))), F.lit(0.0)).alias("k")
        )
        desc = True if descending is None else descending
        order = [F.col("k").desc() if desc else F.col("k").asc(), F.col("TckrSymb").asc()]
        placed = with_position(keyed, order).select("TckrSymb", "position")
    else:
        order = [F.col("TckrSymb").desc() if descending else F.col("TckrSymb").asc()]
        placed = with_position(symbols, order).select("TckrSymb", "position")
    return grid.join(placed, "TckrSymb").select("position", "TckrSymb", "trade_date", *metrics)


def available_dates(history: DataFrame) -> DataFrame:
    """Sessions of the history newest first, with the number of rows of each.

    One row per session date, so one ordered window over it is small.
    """
    per = history.groupBy("trade_date").agg(F.count(F.lit(1)).cast("bigint").alias("symbols"))
    return per.select(
        F.row_number().over(Window.orderBy(F.col("trade_date").desc())).cast("int").alias("position"),
        "trade_date",
        "symbols",
    )


def premium_bands(history: DataFrame) -> DataFrame:
    """Colour band of both roll premiums of every history row."""
    return history.select(
        "trade_date", "TckrSymb",
        premium_band("next_current").alias("next_band"),
        premium_band("far_next").alias("far_band"),
    )


def premium_band_counts(history: DataFrame) -> DataFrame:
    """Per session, how many stocks fall in each band of the near roll premium."""
    b = premium_band("next_current")
    return history.groupBy("trade_date").agg(
        F.count(F.when(b == "pos-strong", 1)).cast("bigint").alias("pos_strong"),
        F.count(F.when(b == "pos", 1)).cast("bigint").alias("pos"),
        F.count(F.when(b == "neg", 1)).cast("bigint").alias("neg"),
        F.count(F.when(b == "neg-strong", 1)).cast("bigint").alias("neg_strong"),
        F.count(F.when(b.isNull(), 1)).cast("bigint").alias("none"),
    )


def premium_extremes(history: DataFrame, n: int = 10) -> DataFrame:
    """Per session the ``n`` richest and ``n`` cheapest near roll premiums."""
    valued = history.where(F.col("next_current").isNotNull())
    ends = valued.withColumn("end", F.explode(F.array(F.lit("top"), F.lit("bottom"))))
    key = F.when(F.col("end") == "top", -F.col("next_current")).otherwise(F.col("next_current"))
    ranked = top_n(ends, ["trade_date", "end"], [key.asc(), F.col("TckrSymb").asc()], n, "place")
    return ranked.select("trade_date", "end", F.col("place").cast("int"), "TckrSymb", "next_current")


def premium_quantiles_approx(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per session approximate quartiles of the near roll premium.

    ``percentile_approx`` keeps a mergeable sketch per group, so it combines
    map-side like a sum and never gathers a session's values in one place.
    """
    valued = history.where(F.col("next_current").isNotNull())
    agg = valued.groupBy("trade_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("next_current", list(QUANTILES), accuracy).alias("q"),
    )
    return agg.select("trade_date", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(["q25", "q50", "q75"])])


# -- picks --------------------------------------------------------------------

def bundle_dates(picks: DataFrame) -> DataFrame:
    """Distinct sessions with picks on either side, as ``yyyyMMdd`` text."""
    return picks.select(compact_date("trade_date").alias("trade_date")).distinct()


def picks_view(picks: DataFrame, date: str | None = None, side: str = "long") -> DataFrame:
    """One session's picks of one side in rank order; by default the newest bundle date."""
    day = F.lit(date) if date else None
    if day is None:
        newest = picks.agg(F.max("trade_date").alias("trade_date"))
        chosen = picks.join(F.broadcast(newest), "trade_date", "left_semi")
    else:
        chosen = picks.where(compact_date("trade_date") == day)
    return chosen.where(F.col("side") == side).select(
        "rank", "TckrSymb", "score", "price_chg_pct", "ClsPric", "UndrlygPric", "futures_premium_pct",
        "turnover_cr", "combined_oi_change", "oi_change_pct", "XpryDt", "TradDt",
    ).orderBy("rank")


def picks_dates(picks: DataFrame, n: int = PICK_DATES) -> DataFrame:
    """The newest ``n`` bundle dates, with which sides have picks.

    One row per session reaches the window, which then keeps ``n``.
    """
    per = picks.groupBy("trade_date").agg(
        F.max((F.col("side") == "long").cast("int")).alias("l"),
        F.max((F.col("side") == "short").cast("int")).alias("s"),
    )
    w = Window.orderBy(F.col("trade_date").desc())
    return (
        per.select("*", F.row_number().over(w).alias("position"))
        .where(F.col("position") <= n)
        .select(
            F.col("position").cast("int"),
            compact_date("trade_date").alias("trade_date"),
            (F.col("l") == 1).alias("has_long"),
            (F.col("s") == 1).alias("has_short"),
        )
    )


def pick_directions(picks: DataFrame) -> DataFrame:
    """Direction class of each pick's price change, premium over spot and OI change."""
    return picks.select(
        "trade_date", "side", "rank",
        direction("price_chg_pct").alias("price_dir"),
        direction("futures_premium_pct").alias("premium_dir"),
        direction("oi_change_pct").alias("oi_dir"),
    )


def picks_summary(picks: DataFrame) -> DataFrame:
    """Per side: sessions with picks, picks, newest session, distinct symbols."""
    return picks.groupBy("side").agg(
        F.count_distinct("trade_date").cast("bigint").alias("dates"),
        F.count(F.lit(1)).cast("bigint").alias("picks"),
        F.max("trade_date").alias("latest"),
        F.count_distinct("TckrSymb").cast("bigint").alias("symbols"),
    )


def pick_frequency(picks: DataFrame) -> DataFrame:
    """How often each stock was picked per side, best rank, first and last dates, mean score.

    Scores are rounded to tenths, so the mean is taken over whole tenths with
    one final division: the result is the correctly rounded average and does
    not depend on the order in which partitions are summed.
    """
    tenths = F.rint(F.col("score") * F.lit(10.0)).cast("bigint")
    return picks.groupBy("side", "TckrSymb").agg(
        F.count_distinct("trade_date").cast("bigint").alias("picks"),
        F.min("rank").cast("int").alias("best_rank"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        (F.sum(tenths).cast("double") / (F.lit(10.0) * F.count("score"))).alias("mean_score"),
    )


def picks_both_sides(picks: DataFrame) -> DataFrame:
    """Stocks on both lists in the same session, with both ranks and scores."""
    lg = picks.where(F.col("side") == "long").select(
        "trade_date", "TckrSymb", F.col("rank").alias("long_rank"), F.col("score").alias("long_score")
    )
    sh = picks.where(F.col("side") == "short").select(
        "trade_date", "TckrSymb", F.col("rank").alias("short_rank"), F.col("score").alias("short_score")
    )
    return lg.join(sh, ["trade_date", "TckrSymb"]).select(
        "trade_date", "TckrSymb", "long_rank", "short_rank", "long_score", "short_score"
    )


def picks_with_scanner(picks: DataFrame, scanner_rows: DataFrame) -> DataFrame:
    """Picks the external scanner listed the same day (symbol compared after trimming)."""
    entries = scanner_rows.select(
        F.col("scan_date").alias("trade_date"), F.trim(F.col("symbol")).alias("TckrSymb"), "mcap", "sector"
    )
    matched = picks.select("trade_date", "side", "rank", "TckrSymb", "score").join(
        entries, ["trade_date", "TckrSymb"]
    )
    return matched.groupBy("trade_date", "side", "rank", "TckrSymb", "score").agg(
        F.max("mcap").cast("bigint").alias("mcap"),
        F.min("sector").alias("sector"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    )


# -- scanner ------------------------------------------------------------------

def scanner_view(days: DataFrame, rows: DataFrame, date: str | None = None, sort_by: str = "mcap",
                 descending: bool | None = None) -> DataFrame:
    """One day's scanner picks, numbered in display order (market cap, largest first, by default).

    With no date the newest ``scan_date`` (as ``yyyyMMdd`` text) is shown.  One
    day's list is small (it is one input row), so a single ordered window is fine.
    """
    if date is None:
        newest = days.agg(F.max("scan_date").alias("d"))
        day = newest.select(F.try_to_date(F.col("d"), "yyyyMMdd").alias("scan_date"))
        chosen = rows.join(F.broadcast(day), "scan_date", "left_semi")
    else:
        chosen = rows.where(F.col("scan_date") == F.try_to_date(F.lit(date), "yyyyMMdd"))
    sym = F.coalesce(F.col("symbol"), F.lit(""))
    sec = F.coalesce(F.col("sector"), F.lit(""))
    if sort_by == "mcap":
        desc = True if descending is None else descending
        order = [F.col("mcap").desc_nulls_last() if desc else F.col("mcap").asc_nulls_last(), sym.asc(), sec.asc()]
    elif sort_by == "symbol":
        order = [sym.desc() if descending else sym.asc(), F.col("mcap").desc_nulls_last(), sec.asc()]
    else:
        order = [sec.desc() if descending else sec.asc(), F.col("mcap").desc_nulls_last(), sym.asc()]
    w = Window.partitionBy("scan_date").orderBy(*order)
    return chosen.select(
        F.row_number().over(w).cast("int").alias("position"), "symbol", "mcap", "sector"
    )


def scanner_sector_mix(rows: DataFrame) -> DataFrame:
    """Per scanned day and sector: entries, distinct trimmed symbols, combined market cap."""
    return rows.groupBy("scan_date", "sector").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_distinct(F.trim(F.col("symbol"))).cast("bigint").alias("symbols"),
        F.sum("mcap").cast("bigint").alias("total_mcap"),
    )

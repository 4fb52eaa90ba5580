"""Operators over stock-futures rows: expiry ranks, nearest closes, OI totals.

Every grouping here is keyed by (session, symbol).  Aggregations run map-side
before the shuffle, and the only window (the expiry rank) is cut at rank 3 so
Spark plans it as a partial ``WindowGroupLimit`` ahead of the exchange: no task
ever receives more than three rows per (session, symbol) from one input split,
however many copies of a contract the reports hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_SYMBOL = ["trade_date", "TckrSymb"]


def expiry_order() -> list[Column]:
    """Order of a symbol's contracts within a session: expiry, then name, then close.

    Duplicate rows take separate places; month gaps are ignored.  A missing
    close sorts after any present one.
    """
    return [F.col("XpryDt").asc(), F.col("FinInstrmNm").asc(), F.col("ClsPric").asc_nulls_last()]


def with_expiry_rank(stf: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``expiry_rank`` (1 = nearest) per (session, symbol)."""
    w = Window.partitionBy(*(keys or SESSION_SYMBOL)).orderBy(*expiry_order())
    return stf.withColumn("expiry_rank", F.row_number().over(w))


def nearest_contracts(stf: DataFrame, n: int = 3, keys: list[str] | None = None) -> DataFrame:
    """The ``n`` nearest contracts of each (session, symbol), pivoted to columns.

    Output per group: ``M{k}_Contract`` and ``M{k}_Close`` for k = 1..n, NULL for
    a missing rank.  Closes are the raw values (zeros kept).
    """
    keys = keys or SESSION_SYMBOL
    ranked = with_expiry_rank(stf, keys).where(F.col("expiry_rank") <= n)
    aggs = []
    for k in range(1, n + 1):
        hit = F.col("expiry_rank") == k
        aggs.append(F.max(F.when(hit, F.col("FinInstrmNm"))).alias(f"M{k}_Contract"))
        aggs.append(F.max(F.when(hit, F.col("ClsPric"))).alias(f"M{k}_Close"))
    return ranked.groupBy(*keys).agg(*aggs)


def front_month_with_oi(stf: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (session, symbol): the nearest contract's row and OI totals over all expiries.

    One aggregation, no window: the nearest contract is the minimum of a struct
    that leads with the expiry order, and the totals are sums.  Both combine
    map-side, so a hot symbol or many copies of a row never pile up in one task.

    Output: keys, ``XpryDt, FinInstrmNm, ClsPric, PrvsClsgPric, UndrlygPric,
    TtlTrfVal, TradDt`` of the nearest contract, ``combined_oi_change`` (sum of
    the change) and ``combined_prev_oi`` (sum of OI minus change), both 0 when
    every value is missing.
    """
    keys = keys or SESSION_SYMBOL
    nearest = F.min(
        F.struct(
            F.col("XpryDt"),
            F.col("FinInstrmNm"),
            F.col("ClsPric").isNull().alias("close_missing"),
            F.col("ClsPric"),
            F.col("PrvsClsgPric"),
            F.col("UndrlygPric"),
            F.col("TtlTrfVal"),
            F.col("TradDt"),
        )
    ).alias("m1")
    totals = stf.groupBy(*keys).agg(
        nearest,
        F.coalesce(F.sum("ChngInOpnIntrst"), F.lit(0)).cast("bigint").alias("combined_oi_change"),
        F.coalesce(F.sum(F.col("OpnIntrst") - F.col("ChngInOpnIntrst")), F.lit(0))
        .cast("bigint")
        .alias("combined_prev_oi"),
    )
    return totals.select(
        *keys,
        *[F.col(f"m1.{c}").alias(c) for c in
          ["XpryDt", "FinInstrmNm", "ClsPric", "PrvsClsgPric", "UndrlygPric", "TtlTrfVal", "TradDt"]],
        "combined_oi_change",
        "combined_prev_oi",
    )


def contract_summary(stf: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (session, symbol, expiry): its first row in expiry order and OI sums.

    ``first`` is the minimum of a struct led by the contract name and close
    (missing close last), so it is the row of lowest expiry rank among that
    expiry's rows.  Sums skip nulls and stay NULL when all are missing.
    """
    keys = keys or SESSION_SYMBOL
    return stf.groupBy(*keys, "XpryDt").agg(
        F.min(
            F.struct(
                F.col("FinInstrmNm"),
                F.col("ClsPric").isNull().alias("close_missing"),
                F.col("ClsPric"),
                F.col("PrvsClsgPric"),
                F.col("UndrlygPric"),
                F.col("TtlTrfVal"),
                F.col("TradDt"),
            )
        ).alias("first"),
        F.sum("ChngInOpnIntrst").alias("chg"),
        F.sum(F.col("OpnIntrst") - F.col("ChngInOpnIntrst")).alias("prev"),
    )


def front_month_from_summary(summary: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """:func:`front_month_with_oi` computed from :func:`contract_summary` rows."""
    keys = keys or SESSION_SYMBOL
    agg = summary.groupBy(*keys).agg(
        F.min(F.struct(F.col("XpryDt"), F.col("first"))).alias("m"),
        F.coalesce(F.sum("chg"), F.lit(0)).cast("bigint").alias("combined_oi_change"),
        F.coalesce(F.sum("prev"), F.lit(0)).cast("bigint").alias("combined_prev_oi"),
    )
    return agg.select(
        *keys,
        F.col("m.XpryDt").alias("XpryDt"),
        *[F.col(f"m.first.{c}").alias(c) for c in
          ["FinInstrmNm", "ClsPric", "PrvsClsgPric", "UndrlygPric", "TtlTrfVal", "TradDt"]],
        "combined_oi_change",
        "combined_prev_oi",
    )


def combined_open_interest(stf: DataFrame) -> DataFrame:
    """Per (session, symbol): OI, its change and the previous OI summed over every expiry."""
    return stf.groupBy(*SESSION_SYMBOL).agg(
        F.coalesce(F.sum("OpnIntrst"), F.lit(0)).cast("bigint").alias("total_oi"),
        F.coalesce(F.sum("ChngInOpnIntrst"), F.lit(0)).cast("bigint").alias("combined_oi_change"),
        F.coalesce(F.sum(F.col("OpnIntrst") - F.col("ChngInOpnIntrst")), F.lit(0))
        .cast("bigint")
        .alias("combined_prev_oi"),
    )


def expiry_ladder(stf: DataFrame) -> DataFrame:
    """Every stock-futures row numbered by expiry within its (session, symbol).

    Rows are first counted per distinct (session, symbol, expiry, name, close),
    so exact copies collapse map-side into one row with a count; the window then
    runs over distinct contracts only, and each contract's places are expanded
    back with ``sequence``.  The output has one row per input row.
    """
    distinct = stf.groupBy(*SESSION_SYMBOL, "XpryDt", "FinInstrmNm", "ClsPric").agg(
        F.count(F.lit(1)).alias("copies")
    )
    w = Window.partitionBy(*SESSION_SYMBOL).orderBy(*expiry_order())
    placed = distinct.select(
        "*",
        (F.sum("copies").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("copies") + 1)
        .alias("first_place"),
        F.sum("copies").over(Window.partitionBy(*SESSION_SYMBOL)).alias("n_expiries"),
    )
    return placed.select(
        *SESSION_SYMBOL,
        F.explode(
            F.sequence(
                F.col("first_place").cast("int"), (F.col("first_place") + F.col("copies") - 1).cast("int")
            )
        ).alias("expiry_rank"),
        "XpryDt",
        "FinInstrmNm",
        "ClsPric",
        F.col("n_expiries").cast("bigint").alias("n_expiries"),
    )

"""Ranks within groups: average-tie percentile ranks and top-N cuts.

A group may hold a large share of all rows, so it is never sorted in one task.  Approximate quantiles split the
values of each group into ranges; because a quantile is itself one of the values, every frequent value is a range of
its own.  Exact counts of rows for each range then give the place where a range begins, and only rows
inside the same range are sorted.  Rows that hold a boundary value need no sorting at all: their rank follows from the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollsight.session import materialised

RANGES = 32
SKETCH_ACCURACY = 1000
SPREAD = 64


def _range_of(value: Column, bounds: Column) -> Column:
    """Number of the value's range: odd for a boundary itself, even between boundaries, -1 for a missing value."""
    below = F.size(F.filter(bounds, lambda b: b < value))
    return F.when(value.isNull(), -1).otherwise(below * 2 + F.array_contains(bounds, value).cast("int"))


def _range_counts(df: DataFrame, group: list[str], names: list[str]) -> DataFrame:
    """For each group, value column and range: ``cnt`` rows, ``below`` in lower ranges, ``n`` in all, and the group's ``bounds``.

    The table has at most ``2 * RANGES`` rows for each group and column, which makes it safe to broadcast.
    """
    probs = [i / RANGES for i in range(1, RANGES)]
    found = df.groupBy(*group).agg(*[F.array_distinct(F.percentile_approx(f"_v_{n}", probs, SKETCH_ACCURACY)).alias(f"_b_{n}") for n in names])
    ranged = df.join(F.broadcast(found), group).select(
        *group, F.inline(F.array(*[F.struct(F.lit(i).alias("_column"), _range_of(F.col(f"_v_{n}"), F.col(f"_b_{n}")).alias("_range")) for i, n in enumerate(names)])), *[f"_b_{n}" for n in names]
    )
    counts = ranged.where("_range >= 0").groupBy(*group, "_column", "_range").agg(F.count(F.lit(1)).alias("_cnt"), *[F.first(f"_b_{n}").alias(f"_b_{n}") for n in names])
    column = Window.partitionBy(*group, "_column")
    before = column.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("*", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_below"), F.sum("_cnt").over(column).alias("_n"))


def with_percentile_ranks(df: DataFrame, group: list[str], values: dict[str, Column], tie: str) -> DataFrame:
    """Add an average-tie percentile rank (0-100) within ``group`` for each entry of ``values`` (name -> value).

    ``p(v) = (count below v + (count equal to v + 1) / 2) / count * 100`` over the group's non-null values, NULL
    for a NULL value.  ``tie`` is any column that tells rows of a group apart; it spreads rows of equal value over tasks.
    ``df`` is materialised, as it is read three times.
    """
    names = list(values)
    rows = materialised(df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()]))
    counts = materialised(_range_counts(rows, group, names))
    bounds = counts.groupBy(*group).agg(*[F.first(f"_b_{n}").alias(f"_b_{n}") for n in names])
    out = rows.join(F.broadcast(bounds), group, "left").select(
        *df.columns, *[f"_v_{n}" for n in names], *[F.coalesce(_range_of(F.col(f"_v_{n}"), F.col(f"_b_{n}")), F.lit(-1)).alias(f"_r_{n}") for n in names]
    )
    for i, name in enumerate(names):
        value, part = F.col(f"_v_{name}"), F.col(f"_r_{name}")
        bound = part % 2 != 0
        places = counts.where(F.col("_column") == i).select(*group, F.col("_range").alias(f"_r_{name}"), "_cnt", "_below", "_n")
        inside = Window.partitionBy(*group, f"_r_{name}", F.when(bound, F.pmod(F.xxhash64(tie), F.lit(SPREAD))).otherwise(0)).orderBy(value)
        # Twice the number of rows below, plus the number of equal rows, plus 1.
        sorted_place = F.rank().over(inside) + F.count(value).over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        twice = F.col("_below") * 2 + F.when(bound, F.col("_cnt") + 1).otherwise(sorted_place)
        out = out.join(F.broadcast(places), [*group, f"_r_{name}"], "left").withColumn(name, twice / F.lit(2.0) / F.col("_n") * F.lit(100.0)).drop("_cnt", "_below", "_n")
    return out.select(*df.columns, *names)


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """First ``n`` rows of each group in ``order``, numbered from 1 in ``name``.

    ``row_number() <= n`` is planned as a partial ``WindowGroupLimit`` before the
    shuffle, so a group never sends more than ``n`` rows per input split.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)

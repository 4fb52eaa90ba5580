"""Calendars of weekdays derived from the data, without a holiday list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollsight.functions.dates import is_weekday


def weekdays_between(bounds: DataFrame, start: Column, end: Column) -> DataFrame:
    """Monday-to-Friday dates from ``start`` to ``end`` (both included), one row each.

    ``bounds`` is a one-row aggregate; the dates are generated with
    ``sequence`` from it, so the calendar is as long as the span of the data.
    """
    days = bounds.select(
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("trade_date")
    ).where(F.col("trade_date").isNotNull())
    return days.where(is_weekday("trade_date"))

"""Roll-premium trend with answers worked out by hand, and recovery of a broken first import."""

import datetime as dt

import pytest

from rollsight.plans.rolls import premium_trend


def test_trend_over_the_newest_sessions(spark):
    day = lambda n: dt.date(2026, 1, n)
    rows = [
        (day(1), "UP", 90.0), (day(2), "UP", 1.0), (day(5), "UP", 3.0), (day(6), "UP", 5.0),
        (day(2), "GAP", 4.0), (day(5), "GAP", None), (day(6), "GAP", 1.0),
        (day(2), "FLAT", 0.1), (day(5), "FLAT", 0.1), (day(6), "FLAT", 0.1),
        (day(6), "ONE", 2.0), (day(1), "OLD", 2.0),
    ]
    history = spark.createDataFrame(rows, "trade_date date, TckrSymb string, next_current double")
    found = {r["TckrSymb"]: (r["points"], r["slope"]) for r in premium_trend(history, 3).collect()}
    assert found == {"UP": (3, pytest.approx(2.0)), "GAP": (2, pytest.approx(-1.5)), "FLAT": (3, 0.0), "ONE": (1, None), "OLD": (0, None)}
    assert premium_trend(history.limit(0)).count() == 0

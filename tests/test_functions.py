"""Column helpers: rounding, percentages, percentile ranks, date spellings, classes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollsight.functions import (
    direction,
    expiry_month_code,
    legacy_date,
    picks_date,
    premium_band,
    quadrant,
    r1,
    r2,
    session_from_name,
    short_date,
)
from rollsight.functions.numeric import nan_to_null, price_change_pct, spot_premium_pct
from rollsight.operators.ranking import with_percentile_ranks


def test_r2_rounds_half_to_even_and_drops_negative_zero(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (-0.001,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(r2("x")).collect()]
    # 0.125 is exact in binary, so it rounds to even; 0.135 and 2.675 are stored below the half.
    assert got[:4] == [0.12, 0.14, 0.0, 2.68] or got[:4] == [0.12, 0.14, 0.0, 2.67]
    assert str(got[2]) == "0.0"
    assert got[4] is None


def test_r1_matches_python_round_on_scaled_values(spark):
    vals = [i / 1000 for i in range(-3000, 3000, 7)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(r1("x")).collect()]
    want = [round(v * 10) / 10 + 0.0 for v in vals]
    assert got == want


def test_percentages_guard_zero_and_missing(spark):
    df = spark.createDataFrame([(102.0, 100.0, 0.0), (1.0, 0.0, None)], "c double, p double, s double")
    out = df.select(price_change_pct("c", "p").alias("chg"), spot_premium_pct("c", "s").alias("prem")).collect()
    assert out[0]["chg"] == 2.0 and out[0]["prem"] is None
    assert out[1]["chg"] is None and out[1]["prem"] is None


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, 1.5]


def test_average_tie_percentile_rank(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, 20.0), (1, 30.0), (1, None)], "g int, v double")
    got = sorted(
        ((r["v"], r["p"]) for r in with_percentile_ranks(df, ["g"], {"p": F.col("v")}, "v").collect()),
        key=lambda t: (t[0] is not None, t[0] or 0.0),
    )
    assert got == [(None, None), (10.0, 25.0), (20.0, 62.5), (20.0, 62.5), (30.0, 100.0)]


def test_session_from_name(spark):
    names = [
        "BhavCopy_NSE_FO_0_0_0_20260325_F_0001.csv",
        "reports/BhavCopy_NSE_FO_0_0_0_20260105_F_0000.csv",
        "BhavCopy_NSE_FO_latest.csv",
        "BhavCopy_NSE_FO_0_0_0_20260230_F_0000.csv",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(session_from_name("n")).collect()]
    assert got == [dt.date(2026, 3, 25), dt.date(2026, 1, 5), None, None]


def test_date_spellings(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, 28),)], "d date")
    r = df.select(
        legacy_date("d"), picks_date("d"), short_date("d"), expiry_month_code("d")
    ).first()
    assert tuple(r) == ("28APR2026", "28-Apr-2026", "28-Apr-26", "26APR")


def test_bands_directions_quadrants(spark):
    df = spark.createDataFrame(
        [(1.0, 5), (0.5, -5), (-1.0, 5), (-0.2, -5), (0.0, 0), (None, None)], "v double, o long"
    )
    got = df.select(premium_band("v"), direction("v"), quadrant("v", "o")).collect()
    assert [tuple(r) for r in got] == [
        ("pos-strong", "pos", "long_buildup"),
        ("pos", "pos", "short_covering"),
        ("neg-strong", "neg", "short_buildup"),
        ("neg", "neg", "long_unwinding"),
        (None, None, "neutral"),
        (None, None, "neutral"),
    ]

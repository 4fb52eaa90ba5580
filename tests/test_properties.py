"""Generated checks: rounding and percentile ranks against pandas on the same values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollsight.functions import r1, r2
from rollsight.operators.ranking import with_percentile_ranks

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(finite, min_size=1, max_size=400))
def test_rounding_matches_pandas(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [(r[0], r[1]) for r in df.select(r2("x"), r1("x")).collect()]
    s = pd.Series(values, dtype="float64")
    want = list(zip((s.round(2) + 0.0).tolist(), (s.round(1) + 0.0).tolist()))
    assert got == want


groups = st.lists(
    st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=60),
    min_size=1, max_size=6,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups)
def test_percentile_rank_matches_pandas(spark, data):
    rows = [(g, i, v) for g, vals in enumerate(data) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g int, i int, v double")
    got = {(r["g"], r["i"]): r["p"] for r in with_percentile_ranks(df, ["g"], {"p": F.col("v")}, "i").collect()}
    for g, vals in enumerate(data):
        want = pd.Series(vals, dtype="float64").rank(pct=True) * 100
        for i, w in enumerate(want):
            p = got[(g, i)]
            assert p is None if np.isnan(w) else p == w

"""Continuous prices, max pain, weight fits and equity curves against plain loops over the same reports."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollsight.plans import backtest, jobs, options, screener


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _close(a, b) -> bool:
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _contracts(spark, folder) -> dict:
    """Per session and stock, its contracts in expiry order as (expiry, close)."""
    found = defaultdict(list)
    for r in jobs.read_reports(spark, folder).where("FinInstrmTp = 'STF'").collect():
        found[r["trade_date"], r["TckrSymb"]].append((r["XpryDt"], r["FinInstrmNm"], r["ClsPric"] is None, r["ClsPric"] or 0.0, r["ClsPric"]))
    return {key: [(c[0], c[4]) for c in sorted(rows)] for key, rows in found.items()}


def test_continuous_prices_equal_a_walk_through_each_stock(spark, folder):
    series = defaultdict(list)
    for (day, stock), contracts in sorted(_contracts(spark, folder).items()):
        if (contracts[0][1] or 0) > 0:
            series[stock].append((day, *contracts[0], contracts))
    want = {}
    for stock, rows in series.items():
        factor = 1.0
        for i in range(len(rows) - 1, -1, -1):
            day, expiry, close, _ = rows[i]
            ratio = None
            if i and rows[i - 1][1] != expiry:
                ratio = (next((c for e, c in rows[i - 1][3] if e == expiry), None) or None) and next(c for e, c in rows[i - 1][3] if e == expiry) / rows[i - 1][2]
            want[day, stock] = (expiry, close, ratio, close * factor)
            factor *= ratio or 1.0
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.continuous_futures(spark, folder).collect()}
    assert found.keys() == want.keys() and any(w[2] for w in want.values())
    for key, (expiry, close, ratio, adjusted) in want.items():
        assert found[key][:2] == (expiry, close) and _close(found[key][2], ratio) and _close(found[key][3], adjusted), key


def _pain(rows):
    """Payout at every strike, by going through all options."""
    paid = {k: sum(oi * max((k - s) if kind == "CE" else (s - k), 0) for kind, s, oi in rows) for k in {s for _, s, _ in rows}}
    calls, puts = (sum(oi for kind, _, oi in rows if kind == side) for side in ("CE", "PE"))
    best = min(paid, key=lambda k: (paid[k], k))
    return calls, puts, puts / calls if calls else None, *((best, paid[best]) if calls or puts else (None, None))


def test_max_pain_equals_trying_every_strike(spark, folder):
    groups = defaultdict(list)
    for r in options.option_rows(spark.read.parquet(f"{folder}/fo_reports.parquet")).collect():
        if r["StrkPric"] is not None and r["OpnIntrst"] is not None:
            groups[r["trade_date"], r["TckrSymb"], r["XpryDt"]].append((r["OptnTp"], r["StrkPric"], r["OpnIntrst"]))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.option_max_pain(spark, folder).collect()}
    assert found.keys() == groups.keys()
    assert all(all(map(_close, found[key], _pain(rows))) for key, rows in groups.items())


def test_max_pain_with_ties_and_without_open_interest(spark):
    # Made-up options: equal payouts between two strikes, no open interest at all, puts only.
    rows = [("A", "CE", 0.1, 5), ("A", "PE", 0.7, 5), ("A", "CE", 0.3, 0), ("B", "CE", 9.0, 0), ("C", "PE", 2.0, 4), ("C", "PE", 1.0, 4)]
    table = spark.createDataFrame(rows, "TckrSymb string, OptnTp string, StrkPric double, OpnIntrst long").withColumns({"trade_date": F.lit("2026-01-05").cast("date"), "XpryDt": F.lit("2026-01-29").cast("date")})
    found = {r["TckrSymb"]: tuple(r)[3:] for r in options.option_max_pain(table).collect()}
    assert found == {"A": (5, 5, 1.0, 0.1, 3.0), "B": (0, 0, None, None, None), "C": (0, 8, None, 2.0, 0.0)}


def test_fit_and_equity_curve_equal_plain_sums(spark, folder):
    contracts = _contracts(spark, folder)
    days = sorted({day for day, _ in contracts})
    following = dict(zip(days, days[1:]))
    reports = spark.read.parquet(f"{folder}/fo_reports.parquet")
    fronts = {(r["trade_date"], r["TckrSymb"]): r["ClsPric"] for r in screener.build_up_candidates(reports).collect()}
    groups, sides = defaultdict(list), defaultdict(list)
    for r in jobs.build_up_scores(spark, folder).collect():
        key = (r["trade_date"], r["TckrSymb"])
        later = next((c for e, c in contracts.get((following.get(key[0]), key[1]), []) if e == contracts[key][0][0]), None)
        gain = round((later - fronts[key]) / fronts[key] * 100, 2) * (-1 if r["side"] == "short" else 1) if later else None
        groups[r["side"], key[0]].append((r["position"], gain))
        ranks = [r["price_rank"], r["vol_rank"], r["oi_rank"]]
        if None not in (gain, *ranks):
            sides[r["side"]].append((*ranks, gain))
    curve = {(r["side"], r["trade_date"]): r for r in jobs.picks_equity_curve(spark, folder).collect()}
    assert curve.keys() == groups.keys()
    growth = defaultdict(lambda: 1.0)
    for key in sorted(groups):
        for most, count, mean, total in ((5, "trades", "mean_gain", "growth"), (10**9, "bench_trades", "bench_gain", "bench_growth")):
            gains = [g for place, g in groups[key] if place <= most and g is not None]
            average = sum(gains) / len(gains) if gains else None
            growth[key[0], total] *= 1 + (average or 0) / 100
            assert curve[key][count] == len(gains) and abs((curve[key][mean] or 0) - (average or 0)) < 1e-6 and _close(curve[key][total], growth[key[0], total]) or pytest.fail(str(key))
    fit = {r["side"]: r for r in jobs.screen_weight_fit(spark, folder).collect()}
    assert fit.keys() == sides.keys()
    for side, rows in sides.items():
        table = np.array(rows)
        x, y = np.column_stack([np.ones(len(rows)), table[:, :3]]), table[:, 3]
        weights, *_ = np.linalg.lstsq(x, y, rcond=None)
        r_squared = 1 - ((y - x @ weights) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert fit[side]["n"] == len(rows) and np.allclose(tuple(fit[side])[2:], [*weights, r_squared], rtol=1e-6, atol=1e-9)


def test_grid_and_runs_equal_a_walk_through_the_sessions(spark, folder):
    rows = {(r["TckrSymb"], r["trade_date"]): tuple(r)[2:] for r in jobs.buildup_quadrants(spark, folder).collect()}
    days, stocks = sorted({d for _, d in rows}), {s for s, _ in rows}
    cells = {(r[0], r[1]): (r["price_chg_pct"], r["combined_oi_change"], r["quadrant"]) for r in jobs.oi_buildup_history(spark, folder).collect()}
    assert cells == {(s, d): rows.get((s, d), (None, None, None)) for s in stocks for d in days}
    want = {}
    for stock in stocks:
        run = None
        for day in days:
            change, interest, quadrant = rows.get((stock, day), (None, None, None))
            if run and run[0] != quadrant:
                run = None
            if quadrant in (None, "neutral"):
                continue
            if not run:
                run = want[stock, day] = [quadrant, day, 0, 1.0, 0, False]
            run[1:] = day, run[2] + 1, run[3] * (1 + change / 100), run[4] + interest, day == days[-1]
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.build_up_runs(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, (quadrant, last, n, growth, interest, running) in want.items():
        assert found[key][:3] == (quadrant, last, n) and found[key][4:] == (interest, running) and _close(found[key][3], (growth - 1) * 100)


def test_weights_that_are_not_unique_are_missing(spark):
    schema = "side string, price_rank double, vol_rank double, oi_rank double, gain double"
    rows = [("flat", float(i), float(i * i % 7), float(i % 3), 2.0) for i in range(9)]
    rows += [("plane", float(i), float(i * i % 7), 100.0 - i, float(i % 4)) for i in range(9)] + [("few", 1.0, 2.0, 3.0, 4.0), ("few", 2.0, 1.0, None, 4.0)]
    fit = {r["side"]: tuple(r)[1:] for r in backtest.screen_weight_fit(spark.createDataFrame(rows, schema)).collect()}
    assert fit["plane"] == (9, None, None, None, None, None) and fit["few"] == (1, None, None, None, None, None)
    assert fit["flat"][0] == 9 and np.allclose(fit["flat"][1:5], [2, 0, 0, 0]) and fit["flat"][5] is None

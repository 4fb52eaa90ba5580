"""Implied volatility, continuity, versions, spread trades and partners against plain loops over the same reports."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollsight.plans import jobs, spreads, versions, volatility
from rollsight.schemas import REPORT_COLUMNS
from rollsight.sources.reports import dated_rows, report_rows


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _reports(spark, folder):
    return spark.read.parquet(f"{folder}/fo_reports.parquet")


def _worth(spot, strike, years, vol, kind):
    normal = lambda x: math.erfc(-x / math.sqrt(2)) / 2
    d1 = math.log(spot / strike) / (vol * math.sqrt(years)) + vol * math.sqrt(years) / 2
    d2 = d1 - vol * math.sqrt(years)
    return spot * normal(d1) - strike * normal(d2) if kind == "CE" else strike * normal(-d2) - spot * normal(-d1)


def test_options_are_worth_their_close_at_the_implied_volatility(spark, folder):
    rows = jobs.implied_volatility(spark, folder).collect()
    assert len(rows) == report_rows(_reports(spark, folder), extra=["OptnTp"]).where("FinInstrmTp IN ('STO', 'IDO') AND OptnTp IN ('CE', 'PE')").count()
    solved = 0
    for r in rows:
        spot, strike, close, years = r["UndrlygPric"], r["StrkPric"], r["ClsPric"], (r["XpryDt"] - r["trade_date"]).days / 365
        usable = all(x is not None and x > 0 for x in (spot, strike, close, years))
        if usable:
            exercise, most = (max(spot - strike, 0), spot) if r["OptnTp"] == "CE" else (max(strike - spot, 0), strike)
            usable = close - exercise >= 0.001 and most - close >= 0.001
        assert (r["implied_vol"] is not None) == usable
        if usable:
            solved += 1
            assert _worth(spot, strike, years, r["implied_vol"], r["OptnTp"]) == pytest.approx(close, abs=1e-7)
    assert solved


def test_deviations_come_back_over_the_whole_range():
    want = np.array([0.02, 0.3, 1.0, 4.0, 9.0, 0.5, 3.0])
    low, high = np.array([100.0, 90.0, 50.0, 100.0, 99.0, 20.0, 1.0]), np.array([100.0, 100.0, 100.0, 100.0, 100.0, 100.0, 100.0])
    value = np.array([_worth(a, b, 1.0, s, "CE") for a, b, s in zip(low, high, want)])
    assert volatility.solve_deviation(low, high, value) == pytest.approx(want, rel=1e-6)


def _broken_chain(reports):
    """Reports with made-up faults: a stale close and interest, a contract cut off, and every row twice."""
    newest = F.col("TradDt") == F.lit(reports.agg(F.max("TradDt")).first()[0])
    third = F.col("FinInstrmId") % 3 == 0
    changed = reports.where(~(newest & (F.col("FinInstrmId") % 5 == 0))).withColumns(
        {"PrvsClsgPric": F.when(~(newest & third), F.col("PrvsClsgPric")).otherwise(F.col("PrvsClsgPric") + 1), "OpnIntrst": F.when(~(newest & third), F.col("OpnIntrst"))}
    )
    return changed.union(changed)


@pytest.mark.parametrize("broken", [False, True])
def test_continuity_equals_comparing_session_by_session(spark, folder, broken):
    from rollsight.plans.continuity import report_continuity

    reports = _broken_chain(_reports(spark, folder)) if broken else _reports(spark, folder)
    held = defaultdict(lambda: defaultdict(list))
    for r in report_rows(reports, extra=["FinInstrmId"]).collect():
        held[r["FinInstrmTp"], r["trade_date"]][r["FinInstrmId"]].append(r)
    want, last = {}, {}
    for kind, day in sorted(held):
        now, before = held[kind, day], held.get((kind, last.get(kind)), {})
        both = now.keys() & before.keys()
        closes = {i: {r["ClsPric"] for r in before[i]} - {None} for i in both}
        interest = {i: {r["OpnIntrst"] for r in before[i]} - {None} for i in both}
        start = lambda r: None if None in (r["OpnIntrst"], r["ChngInOpnIntrst"]) else r["OpnIntrst"] - r["ChngInOpnIntrst"]
        want[day, kind] = (
            last.get(kind), len(now), len(both), sum(max(r["XpryDt"] for r in before[i]) >= day for i in before.keys() - now.keys()),
            sum(not any(r["PrvsClsgPric"] in closes[i] for r in now[i]) for i in both), sum(not any(start(r) in interest[i] for r in now[i]) for i in both),
        )
        last[kind] = day
    assert {(r[0], r[1]): tuple(r)[2:] for r in report_continuity(reports).collect()} == want


def _landing(spark):
    """Made-up report files of one session: first, repeated, corrected, without futures, and corrected back."""
    day, near, far = dt.date(2026, 1, 5), dt.date(2026, 1, 29), dt.date(2026, 2, 26)
    files = {0: {"A": (100.0, 101.0), "B": (50.0, 51.0)}, 1: {"A": (100.0, 101.0), "B": (50.0, 51.0)}, 2: {"A": (100.0, 102.0), "C": (10.0, None)}, 3: {}, 4: {"A": (100.0, 101.0), "B": (50.0, 51.0), "C": (10.0, None)}}
    rows = []
    for n, stocks in files.items():
        name, at = f"BhavCopy_NSE_FO_0_0_0_20260105_F_{9 - n:04d}.csv", dt.datetime(2026, 1, 5, 18 + n)
        rows.append((day, "IDF", "IDX", near, "IDX1", 5.0, name, at))
        for stock, closes in stocks.items():
            rows += [(day, "STF", stock, expiry, f"{stock}{i}", close, name, at) for i, (expiry, close) in enumerate(zip((near, far), closes))]
    table = spark.createDataFrame(rows, "TradDt date, FinInstrmTp string, TckrSymb string, XpryDt date, FinInstrmNm string, ClsPric double, source_file string, landed_at timestamp")
    return table.withColumns({name: F.lit(None).cast(kind) for name, kind in REPORT_COLUMNS if name not in table.columns})


def test_versions_follow_corrections_and_withdrawals(spark):
    reports = _landing(spark)
    found = versions.premium_history_versions(reports)
    at = lambda hour: hour and dt.datetime(2026, 1, 5, hour)
    rows = {(r["TckrSymb"], r["version"]): (r["next_current"], r["valid_from"], r["valid_to"]) for r in found.collect()}
    assert rows == {
        ("A", 1): (1.0, at(18), at(20)), ("A", 2): (2.0, at(20), at(22)), ("A", 3): (1.0, at(22), None),
        ("B", 1): (2.0, at(18), at(20)), ("B", 2): (2.0, at(22), None), ("C", 1): (None, at(20), None),
    }
    known = lambda hour: {r["TckrSymb"]: r["next_current"] for r in versions.history_known_at(found, at(hour)).collect()}
    assert (known(17), known(19), known(21), known(23)) == ({}, {"A": 1.0, "B": 2.0}, {"A": 2.0, "C": None}, {"A": 1.0, "B": 2.0, "C": None})


def test_open_versions_are_the_newest_state_of_each_session(spark, folder, scratch):
    found = jobs.premium_history_versions(spark, folder, str(scratch / "versions"))
    assert found.groupBy("trade_date", "TckrSymb", "version").count().where("count > 1").count() == 0
    newest = {}
    for r in dated_rows(_reports(spark, folder)).where("FinInstrmTp = 'STF' AND ClsPric IS NOT NULL").groupBy("trade_date", "source_file").agg(F.min("landed_at").alias("at"), F.collect_set("TckrSymb").alias("stocks")).collect():
        newest[r["trade_date"]] = max(newest.get(r["trade_date"], (dt.datetime.min, "", [])), (r["at"], r["source_file"], r["stocks"]))
    open_ = {(r["trade_date"], r["TckrSymb"]) for r in spark.read.parquet(str(scratch / "versions")).where("valid_to IS NULL").collect()}
    assert open_ == {(day, stock) for day, (_, _, stocks) in newest.items() for stock in stocks}


def test_spread_trades_equal_a_walk_through_each_pair(spark, folder):
    pairs = defaultdict(list)
    stocks = defaultdict(list)
    for r in jobs.read_reports(spark, folder).where("FinInstrmTp = 'STF'").collect():
        stocks[r["TckrSymb"], r["trade_date"]].append((r["XpryDt"], r["FinInstrmNm"], r["ClsPric"] is None, r["ClsPric"] or 0.0))
    for (stock, day), contracts in sorted(stocks.items()):
        first, second = (sorted(contracts) + [None])[:2]
        if second and first[3] and second[3]:
            pairs[stock, first[0], second[0]].append((day, first[3], second[3], round((second[3] - first[3]) / first[3] * 100, 2)))
    for limit in (2.0, 1.0):
        want = {}
        for pair, days in pairs.items():
            entry = None
            for i, (day, near, far, premium) in enumerate(days):
                past = [d[3] for d in days[:i]]
                spread = np.std(past, ddof=1) if i >= 5 else 0
                z = round((premium - np.mean(past)) / spread, 6) if spread >= 1e-9 else None
                back = entry is not None and z is not None and z * entry[1] <= 0
                if entry is None and z is not None and abs(z) >= limit:
                    entry = (day, z, near, far)
                    back = False
                if entry and (back or i == len(days) - 1):
                    gain = (far - near - entry[3] + entry[2]) / entry[2] * 100 * (-1 if entry[1] > 0 else 1)
                    want[*pair, entry[0]] = ("sell" if entry[1] > 0 else "buy", entry[1], day, back, gain)
                    entry = None
        rows = jobs.spread_backtest(spark, folder) if limit == 2 else spreads.spread_backtest(report_rows(_reports(spark, folder)).where("FinInstrmTp = 'STF'"), limit)
        found = {tuple(r)[:4]: tuple(r)[4:] for r in rows.collect()}
        assert want and found.keys() == want.keys()
        for key, (side, z, end, back, gain) in want.items():
            assert (found[key][0], *found[key][2:4]) == (side, end, back) and found[key][1] == pytest.approx(z, abs=2e-6) and found[key][4] == pytest.approx(gain, abs=1e-8), key


@pytest.mark.parametrize("block", [1000, 7])
def test_partners_equal_every_pair_by_itself(spark, folder, block, monkeypatch):
    from rollsight.plans import partners

    monkeypatch.setattr(partners, "BLOCK_STOCKS", block)
    moves = defaultdict(dict)
    for r in jobs.build_up_candidates(spark, folder).collect():
        moves[r["TckrSymb"]][r["trade_date"]] = r["price_chg_pct"]
    want = {}
    for stock, own in moves.items():
        fits = []
        for other, theirs in moves.items():
            days = sorted(own.keys() & theirs.keys())
            x, y = np.array([own[d] for d in days]), np.array([theirs[d] for d in days])
            if other != stock and len(days) >= 20 and np.ptp(x) > 0 and np.ptp(y) > 0:
                fits.append((-round(float(np.corrcoef(x, y)[0, 1]), 6), other, len(days), float(np.polyfit(y, x, 1)[0])))
        want |= {(stock, i): f for i, f in enumerate(sorted(fits)[:5], 1)}
    partners = jobs.pair_partners(spark, folder)
    found = {(r["TckrSymb"], r["place"]): r for r in partners.collect()}
    assert want and found.keys() == want.keys() and partners.count() == len(want)
    for key, (corr, other, days, beta) in want.items():
        r = found[key]
        assert (r["partner"], r["sessions"]) == (other, days) and r["corr"] == pytest.approx(-corr, abs=2e-6) and r["beta"] == pytest.approx(beta, rel=1e-6)

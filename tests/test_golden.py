"""The invented golden session: history, snapshot, candidates and picks by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollsight.operators import contracts
from rollsight.plans import premium, screener
from tests import golden


def test_history_of_golden_session(spark):
    got = {
        r["TckrSymb"]: (r["current_px"], r["next_current"], r["far_next"])
        for r in premium.premium_history(golden.reports(spark)).collect()
    }
    assert got == golden.HISTORY


def test_snapshot_order_and_names(spark):
    snap = premium.premium_snapshot(golden.reports(spark)).orderBy("position").collect()
    assert [r["TckrSymb"] for r in snap] == ["DDD", "AAA", "BBB", "CCC", "EEE"]
    aaa = next(r for r in snap if r["TckrSymb"] == "AAA")
    assert (aaa["M1_Contract"], aaa["M2_Contract"], aaa["M3_Contract"]) == ("AAA26APRFUT", "AAA26MAYFUT", "AAA26JUNFUT")
    ccc = next(r for r in snap if r["TckrSymb"] == "CCC")
    assert ccc["M2_Close"] is None and ccc["M2_vs_M1_pct"] is None


def _picks(spark, side):
    rows = (
        screener.daily_picks(golden.reports(spark))
        .where(F.col("side") == side)
        .orderBy("rank")
        .collect()
    )
    return [
        (r["rank"], r["TckrSymb"], r["score"], r["price_chg_pct"], r["futures_premium_pct"], r["turnover_cr"],
         r["combined_oi_change"], r["oi_change_pct"])
        for r in rows
    ]


def test_long_picks(spark):
    assert _picks(spark, "long") == golden.LONG_PICKS


def test_short_picks(spark):
    assert _picks(spark, "short") == golden.SHORT_PICKS


def test_pick_formats(spark):
    r = screener.daily_picks(golden.reports(spark)).where("side = 'long' AND rank = 1").first()
    assert r["XpryDt"] == "28-Apr-2026" and r["TradDt"] == dt.date(2026, 4, 9) and r["ClsPric"] == 102.0


def test_session_without_stock_futures_gives_nothing(spark):
    only_options = golden.reports(spark).where(F.col("FinInstrmTp") != "STF")
    assert premium.premium_history(only_options).count() == 0
    assert screener.daily_picks(only_options).count() == 0


def test_no_decliners_gives_no_short_rows(spark):
    rising = golden.reports(spark).where(F.col("TckrSymb").isin("AAA", "EEE"))
    sides = {r["side"] for r in screener.daily_picks(rising).collect()}
    assert sides == {"long"}


def test_name_date_wins_and_last_file_counts(spark):
    # A corrected file for the same session replaces the first one; an undated copy is ignored.
    corrected = [
        tuple(x if i != 5 else (x + 1.0 if r[2] == "AAA" and i == 5 else x) for i, x in enumerate(r))
        for r in golden.rows("BhavCopy_NSE_FO_0_0_0_20260409_F_0001.csv", trade_date=dt.date(2026, 4, 8))
    ]
    undated = golden.rows("BhavCopy_NSE_FO_latest.csv")
    df = golden.reports(spark, corrected + undated)
    hist = {r["TckrSymb"]: r for r in premium.premium_history(df).collect()}
    assert hist["AAA"]["current_px"] == 103.0
    assert {r["trade_date"] for r in premium.premium_history(df).collect()} == {golden.SESSION}


def test_many_copies_of_one_symbol_change_nothing_but_its_oi(spark):
    # Made-up skew: one symbol's rows repeated 400 times, against a brute-force pandas screen.
    import pandas as pd

    copies = [r for r in golden.rows() if r[2] == "AAA"] * 400
    df = golden.reports(spark, copies)
    got = {r["TckrSymb"]: r for r in screener.build_up_candidates(df).collect()}
    pdf = pd.DataFrame(golden.rows() + copies, columns=golden.SCHEMA.fieldNames())
    stf = pdf[pdf.FinInstrmTp == "STF"]
    for sym, g in stf.groupby("TckrSymb"):
        front = g.sort_values(["XpryDt", "FinInstrmNm", "ClsPric"]).iloc[0]
        if not (front.ClsPric > 0 and front.PrvsClsgPric > 0):
            assert sym not in got
            continue
        assert got[sym]["combined_oi_change"] == int(g.ChngInOpnIntrst.sum())
        assert got[sym]["combined_prev_oi"] == int((g.OpnIntrst - g.ChngInOpnIntrst).sum())
        assert got[sym]["ClsPric"] == front.ClsPric
    ladder = {(r["TckrSymb"], r["expiry_rank"]) for r in contracts.expiry_ladder(
        df.where("FinInstrmTp = 'STF'").withColumn("trade_date", F.lit(golden.SESSION))).collect()}
    assert len([k for k in ladder if k[0] == "AAA"]) == 4 * 401

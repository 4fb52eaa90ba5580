"""Stocks whose futures move together, as partners for a long-short pair."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollsight.operators.ranking import top_n
from rollsight.session import materialised

BLOCK_STOCKS = 1000
FOUND = "TckrSymb string, partner string, sessions long, corr double, beta double"


def _matrix(moves: pd.Series, days: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Moves of each stock by session in hundredths of a percent, and which of them exist."""
    x, there = np.zeros((len(moves), len(days))), np.zeros((len(moves), len(days)))
    for i, stock in enumerate(moves):
        at = [days[m["day"]] for m in stock]
        x[i, at], there[i, at] = [m["move"] for m in stock], 1
    return x, there


def pair_partners(candidates: DataFrame, n: int = 5, least_sessions: int = 20) -> DataFrame:
    """Per stock, the ``n`` others with the highest correlation of daily price changes over the sessions that both have.

    ``beta`` is the slope of the stock's changes on its partner's.  Stocks that share fewer than ``least_sessions`` sessions, or of which
    one never changed its move in them, are no partners.

    Every stock must meet every other one, but as products of matrices: stocks are dealt into blocks, a task takes two blocks and returns
    only each stock's best ``n``.  Changes have two decimals, so all sums are whole numbers and exact.
    """
    moves = candidates.where("price_chg_pct IS NOT NULL").select("TckrSymb", F.unix_date("trade_date").alias("day"), F.rint(F.col("price_chg_pct") * 100).alias("move"))
    stocks = materialised(moves.groupBy("TckrSymb").agg(F.collect_list(F.struct("day", "move")).alias("moves")))
    blocks = max(1, math.ceil(stocks.count() / BLOCK_STOCKS))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = stocks.withColumn("block", F.pmod(F.xxhash64("TckrSymb"), F.lit(blocks)).cast("int"))
    left = dealt.withColumn("other", every)
    right = dealt.select(F.col("TckrSymb").alias("partner"), F.col("moves").alias("partner_moves"), F.col("block").alias("other"), every.alias("block"))

    def compare(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        days = {day: i for i, day in enumerate(sorted({m["day"] for side in (ours["moves"], theirs["partner_moves"]) for stock in side for m in stock}))}
        (x, a), (y, b) = _matrix(ours["moves"], days), _matrix(theirs["partner_moves"], days)
        count, sum_x, sum_y = a @ b.T, x @ b.T, a @ y.T
        spread_x, spread_y = count * ((x * x) @ b.T) - sum_x**2, count * (a @ (y * y).T) - sum_y**2
        shared = count * (x @ y.T) - sum_x * sum_y
        names, others = ours["TckrSymb"].to_numpy(), theirs["partner"].to_numpy()
        fits = (count >= least_sessions) & (spread_x > 0) & (spread_y > 0) & (names[:, None] != others)
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = np.where(fits, np.round(shared / np.sqrt(spread_x * spread_y), 6) + 0.0, -np.inf)
            beta = shared / spread_y
        by_name = np.argsort(np.array([name.encode() for name in others], dtype=object), kind="stable")
        best = by_name[np.argsort(-corr[:, by_name], axis=1, kind="stable")[:, :n]]
        row = np.repeat(np.arange(len(names)), best.shape[1])
        best = best.ravel()
        kept = fits[row, best]
        row, best = row[kept], best[kept]
        return pd.DataFrame({"TckrSymb": names[row], "partner": others[best], "sessions": count[row, best].astype("int64"), "corr": corr[row, best], "beta": beta[row, best]})

    found = left.groupBy("block", "other").cogroup(right.groupBy("block", "other")).applyInPandas(compare, FOUND)
    return top_n(found, ["TckrSymb"], [F.col("corr").desc(), F.col("partner")], n, "place").select("TckrSymb", "place", "partner", "sessions", "corr", "beta")

"""Paper trades of calendar spreads: a stock's next future against its near one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollsight.functions.numeric import roll_premium, zero_to_null
from rollsight.operators.contracts import SESSION_SYMBOL, with_expiry_rank

PAIR = ["TckrSymb", "near_expiry", "next_expiry"]
ENTRY_Z = 2.0
LEAST_HISTORY = 5
STEP = "struct<trade_date:date,z:double,near:double,next:double>"
TRADES = f"array<struct<entry:{STEP},exit:{STEP},reverted:boolean>>"


def spread_scores(stf: DataFrame) -> DataFrame:
    """Per pair of expiries and session: both closes and how unusual the roll premium is, in deviations of the pair's earlier ones.

    ``z`` is NULL until the pair has ``LEAST_HISTORY`` earlier premiums, and while those are all alike.
    """
    place = F.col("expiry_rank")
    at = lambda k, c: F.max(F.when(place == k, F.col(c)))
    pairs = with_expiry_rank(stf).where(place <= 2).groupBy(*SESSION_SYMBOL).agg(
        at(1, "XpryDt").alias("near_expiry"), at(2, "XpryDt").alias("next_expiry"),
        zero_to_null(at(1, "ClsPric")).alias("near"), zero_to_null(at(2, "ClsPric")).alias("next"),
    )
    priced = pairs.withColumn("premium", roll_premium("near", "next")).where("premium IS NOT NULL")
    earlier = Window.partitionBy(*PAIR).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    spread = F.stddev_samp("premium").over(earlier)
    usual = (F.count("premium").over(earlier) >= LEAST_HISTORY) & (spread >= 1e-9)
    z = F.when(usual, F.round((F.col("premium") - F.avg("premium").over(earlier)) / spread, 6))
    return priced.select(*PAIR, "trade_date", z.alias("z"), "near", "next")


def _trades(steps: Column, entry_z: float) -> Column:
    """Trades of one pair, walking through its sessions in order; only one is open at a time."""

    def trade(entry: Column, exit_: Column, reverted: bool) -> Column:
        return F.array(F.struct(entry.alias("entry"), exit_.alias("exit"), F.lit(reverted).alias("reverted")))

    def walk(state: Column, step: Column) -> Column:
        entry, done = state["entry"], state["done"]
        nothing = F.lit(None).cast(STEP)
        opens = entry.isNull() & (F.abs(step["z"]) >= entry_z)
        closes = step["z"] * F.signum(entry["z"]) <= 0
        return (
            F.when(opens, F.struct(step.alias("entry"), done.alias("done")))
            .when(closes, F.struct(nothing.alias("entry"), F.concat(done, trade(entry, step, True)).alias("done")))
            .otherwise(state)
        )

    start = F.struct(F.lit(None).cast(STEP).alias("entry"), F.array().cast(TRADES).alias("done"))
    last = F.element_at(steps, -1)
    return F.aggregate(steps, start, walk, lambda s: F.when(s["entry"].isNull(), s["done"]).otherwise(F.concat(s["done"], trade(s["entry"], last, False))))


def spread_backtest(stf: DataFrame, entry_z: float = ENTRY_Z) -> DataFrame:
    """One row per trade: sell the next expiry against the near one at ``entry_z`` deviations or more, buy at minus that or less.

    A trade ends in the first later session whose premium is back at its mean or beyond (``reverted``), else in the pair's last.
    ``gain`` is the change of the price difference in percent of the near price at entry.  A pair lives for
    the few months in which its contracts are the nearest two, so its sessions fit into one array.
    """
    steps = F.array_sort(F.collect_list(F.struct("trade_date", "z", "near", "next")))
    found = spread_scores(stf).groupBy(*PAIR).agg(steps.alias("steps")).select(*PAIR, F.inline(_trades(F.col("steps"), entry_z)))
    sells = F.col("entry.z") > 0
    change = ((F.col("exit.next") - F.col("exit.near")) - (F.col("entry.next") - F.col("entry.near"))) / F.col("entry.near") * 100
    return found.select(
        *PAIR, F.col("entry.trade_date").alias("entry_date"), F.when(sells, "sell").otherwise("buy").alias("side"), F.col("entry.z").alias("entry_z"),
        F.col("exit.trade_date").alias("exit_date"), "reverted",
        F.when(F.abs(change) < 1e-9, 0.0).when(sells, -change).otherwise(change).alias("gain"),
    )

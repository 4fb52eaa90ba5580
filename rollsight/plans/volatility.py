"""The yearly volatility that option closes imply."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollsight.sources.reports import report_rows

# An option's close must be this far inside its bounds; nearer ones say nothing about volatility.
LEAST_MARGIN = 0.001


def _normal(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function, exact in the lower tail as well."""
    return 0.5 * np.fromiter(map(math.erfc, -x / math.sqrt(2)), float, len(x))


def solve_deviation(low: np.ndarray, high: np.ndarray, time_value: np.ndarray) -> np.ndarray:
    """Deviation of the log price until expiry at which an option out of the money is worth ``time_value``.

    ``low`` and ``high`` are spot and strike in order of size; a call and a put with the same two have equal time values, between 0
    and ``low``.  The value bends from convex to concave at one deviation, and Newton steps from there move towards the
    solution without ever passing it, so they need no bounds.
    """
    gap = np.log(low / high)
    found = np.maximum(np.sqrt(2 * np.abs(gap)), 1e-6)
    open_ = np.arange(len(found))
    for _ in range(200):
        if not len(open_):
            break
        s, a, b = found[open_], low[open_], high[open_]
        d1 = gap[open_] / s + s / 2
        value = a * _normal(d1) - b * _normal(d1 - s)
        step = (time_value[open_] - value) * math.sqrt(2 * math.pi) / (a * np.exp(-d1 * d1 / 2))
        found[open_] = s + step
        open_ = open_[np.abs(step) > 1e-12 * s]
    return found


def implied_volatility(reports: DataFrame) -> DataFrame:
    """Every counting row of a stock or index option with the volatility at which Black-Scholes gives its close.

    Without interest or dividends; time is calendar days over 365.  ``implied_vol`` is NULL where the spot, strike, remaining time or close is
    missing or not positive, and where the close is not inside the bounds that hold at any volatility.  Rows stay where
    they are read: nothing is shuffled.
    """
    rows = report_rows(reports, extra=["FinInstrmId", "StrkPric", "OptnTp"])
    options = rows.where(F.col("FinInstrmTp").isin("STO", "IDO") & F.col("OptnTp").isin("CE", "PE"))

    @F.arrow_udf("double")
    def implied(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            spot, strike, close, days, call = (column.cast(pa.float64()).to_numpy(zero_copy_only=False) for column in batch)
            years = days / 365
            exercise = np.maximum(np.where(call == 1, spot - strike, strike - spot), 0)
            most = np.where(call == 1, spot, strike)
            usable = (spot > 0) & (strike > 0) & (years > 0) & (close - exercise >= LEAST_MARGIN) & (most - close >= LEAST_MARGIN)
            out = np.zeros(len(spot))
            low, high = np.minimum(spot, strike)[usable], np.maximum(spot, strike)[usable]
            out[usable] = solve_deviation(low, high, (close - exercise)[usable]) / np.sqrt(years[usable])
            yield pa.array(out, mask=~usable)

    days = F.datediff("XpryDt", "trade_date")
    call = (F.col("OptnTp") == "CE").cast("int")
    return options.select(
        "trade_date", "FinInstrmId", "TckrSymb", "XpryDt", "StrkPric", "OptnTp", "UndrlygPric", "ClsPric",
        implied("UndrlygPric", "StrkPric", "ClsPric", days, call).alias("implied_vol"),
    )

"""Numeric column expressions.

All percentages follow the same pattern: a double division guarded with
``try_divide`` (so a zero or missing denominator gives NULL instead of an ANSI
error or an infinity), then rounding half to even at a fixed number of places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale, round half to even, scale back; ``-0.0`` comes out as ``0.0``.

    ``rint`` rounds the scaled double the way pandas ``Series.round`` does,
    which Spark's ``round`` (half up) and ``bround`` (on the decimal value) do
    not.  Adding ``0.0`` turns a negative zero into a positive one.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r2(c: Column | str) -> Column:
    """Round half to even at two places."""
    return round_half_even(c, 2)


def r1(c: Column | str) -> Column:
    """Round half to even at one place."""
    return round_half_even(c, 1)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark would otherwise sort NaN above every number."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def zero_to_null(c: Column | str) -> Column:
    """A zero price or open interest means 'not available'."""
    c = _col(c)
    return F.when(c != 0, c)


def _pct(num: Column, den: Column) -> Column:
    return r2(F.try_divide(num, zero_to_null(den)) * F.lit(100.0))


def roll_premium(near: Column | str, far: Column | str) -> Column:
    """Premium of the farther contract over the nearer one, in percent."""
    near, far = _col(near), _col(far)
    return _pct(far - near, near)


def price_change_pct(close: Column | str, prev: Column | str) -> Column:
    """Change of the close over the previous close, in percent."""
    close, prev = _col(close), _col(prev)
    return _pct(close - prev, prev)


def spot_premium_pct(close: Column | str, spot: Column | str) -> Column:
    """Premium of the futures close over the underlying's spot price, in percent."""
    close, spot = _col(close), _col(spot)
    return _pct(close - spot, spot)


def oi_change_pct(change: Column | str, prev_oi: Column | str) -> Column:
    """Open-interest change over the previous open interest, in percent."""
    return _pct(_col(change).cast("double"), _col(prev_oi).cast("double"))


def to_crores(value: Column | str) -> Column:
    """Rupees to crores (1 crore = 10^7), two places."""
    return r2(_col(value) / F.lit(1e7))

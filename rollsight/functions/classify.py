"""Class labels the dashboard colours by and the screen's quadrants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def premium_band(c: Column | str) -> Column:
    """Colour band of a roll premium in percent.

    ``>= 1`` strong positive, ``> 0`` positive, ``<= -1`` strong negative,
    ``< 0`` negative; exactly zero or missing has no band (NULL).
    """
    c = _col(c)
    return (
        F.when(c >= 1, "pos-strong")
        .when(c > 0, "pos")
        .when(c <= -1, "neg-strong")
        .when(c < 0, "neg")
    )


def direction(c: Column | str) -> Column:
    """``pos`` for a rise, ``neg`` for a fall, NULL when zero or missing."""
    c = _col(c)
    return F.when(c > 0, "pos").when(c < 0, "neg")


def quadrant(price_chg: Column | str, oi_chg: Column | str) -> Column:
    """Build-up quadrant from the directions of price and open interest."""
    p, o = _col(price_chg), _col(oi_chg)
    return (
        F.when((p > 0) & (o > 0), "long_buildup")
        .when((p < 0) & (o > 0), "short_buildup")
        .when((p > 0) & (o < 0), "short_covering")
        .when((p < 0) & (o < 0), "long_unwinding")
        .otherwise("neutral")
    )

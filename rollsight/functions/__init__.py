"""Column-level helpers; every function returns a ``pyspark.sql.Column``."""

from rollsight.functions.numeric import (
    nan_to_null,
    oi_change_pct,
    price_change_pct,
    r1,
    r2,
    roll_premium,
    round_half_even,
    spot_premium_pct,
    to_crores,
    zero_to_null,
)
from rollsight.functions.dates import (
    compact_date,
    date_from_compact,
    expiry_month_code,
    is_weekday,
    legacy_date,
    picks_date,
    session_from_name,
    short_date,
)
from rollsight.functions.classify import direction, premium_band, quadrant

__all__ = [
    "compact_date",
    "date_from_compact",
    "direction",
    "expiry_month_code",
    "is_weekday",
    "legacy_date",
    "nan_to_null",
    "oi_change_pct",
    "picks_date",
    "premium_band",
    "price_change_pct",
    "quadrant",
    "r1",
    "r2",
    "roll_premium",
    "round_half_even",
    "session_from_name",
    "short_date",
    "spot_premium_pct",
    "to_crores",
    "zero_to_null",
]

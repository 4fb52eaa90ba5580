"""Date spellings used by report files, archives and pick files.

The exchange names files in two styles: the current one carries ``yyyyMMdd``
(``BhavCopy_NSE_FO_0_0_0_20251212_F_0000.csv``) and the legacy one
``ddMMMyyyy`` with an upper-case English month (``fo12DEC2025bhav.csv.zip``).
Pick files show expiries as ``dd-MMM-yyyy`` (``28-Apr-2026``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First run of eight digits in a file name: the session it reports.
EIGHT_DIGITS = r"(\d{8})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` (the whole value when there is none)."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def date_from_compact(text: Column | str) -> Column:
    """Parse ``yyyyMMdd``; impossible dates and other text give NULL."""
    return F.try_to_date(_col(text), "yyyyMMdd")


def session_from_name(name: Column | str) -> Column:
    """Session of a report file: the first 8-digit run of its base name, as a date."""
    digits = F.regexp_extract(base_name(name), EIGHT_DIGITS, 1)
    return date_from_compact(F.when(digits != "", digits))


def compact_date(d: Column | str) -> Column:
    """``yyyyMMdd``."""
    return F.date_format(_col(d), "yyyyMMdd")


def legacy_date(d: Column | str) -> Column:
    """``ddMMMyyyy`` with the month in upper case, e.g. ``28APR2026``."""
    return F.upper(F.date_format(_col(d), "ddMMMyyyy"))


def picks_date(d: Column | str) -> Column:
    """``dd-MMM-yyyy`` with the month capitalised, e.g. ``28-Apr-2026``."""
    return F.date_format(_col(d), "dd-MMM-yyyy")


def short_date(d: Column | str) -> Column:
    """``dd-MMM-yy``, e.g. ``28-Apr-26``."""
    return F.date_format(_col(d), "dd-MMM-yy")


def expiry_month_code(d: Column | str) -> Column:
    """Two-digit year and upper-case month as in contract names, e.g. ``26APR``."""
    return F.upper(F.date_format(_col(d), "yyMMM"))


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday (``weekday`` is 0 for Monday)."""
    return F.weekday(_col(d)) < 5

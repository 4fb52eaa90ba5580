"""File names of reports, archives and pick files.

Patterns the exchange publishes under, matched without regard to case:

* current style: ``BhavCopy_NSE_FO_0_0_0_{yyyyMMdd}_F_{nnnn}.csv`` or ``.csv.zip``
* legacy style:  ``fo{ddMMMyyyy}bhav.csv.zip``
* historical path of a legacy archive: ``historical/DERIVATIVES/{yyyy}/{MMM}/fo{ddMMMyyyy}bhav.csv.zip``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollsight.functions.dates import base_name, compact_date, legacy_date

UDIFF_NAME = r"^bhavcopy_nse_fo_0_0_0_(\d{8})_f_\d{4}\.csv(\.zip)?$"
UDIFF_ZIP_NAME = r"^bhavcopy_nse_fo_0_0_0_(\d{8})_f_\d{4}\.csv\.zip$"
LEGACY_NAME = r"^fo(\d{2}[a-z]{3}\d{4})bhav\.csv\.zip$"
UDIFF_PREFIX = "BhavCopy_NSE_FO_0_0_0_"
UDIFF_SUFFIX = "_F_0000.csv.zip"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def udiff_session(path: Column | str, zip_only: bool = False) -> Column:
    """Session of a current-style name, NULL when the name or its date is not valid."""
    name = F.lower(base_name(_col(path)))
    pattern = UDIFF_ZIP_NAME if zip_only else UDIFF_NAME
    digits = F.regexp_extract(name, pattern, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def legacy_session(path: Column | str) -> Column:
    """Session of a legacy archive name, NULL when the name or its date is not valid."""
    name = F.lower(base_name(_col(path)))
    text = F.regexp_extract(name, LEGACY_NAME, 1)
    return F.when(text != "", F.try_to_date(text, "ddMMMyyyy"))


def legacy_archive_name(d: Column | str) -> Column:
    """``fo{ddMMMyyyy}bhav.csv.zip`` with an upper-case month."""
    return F.concat(F.lit("fo"), legacy_date(_col(d)), F.lit("bhav.csv.zip"))


def udiff_archive_name(d: Column | str) -> Column:
    """Current-style archive name of a session, file number 0000."""
    return F.concat(F.lit(UDIFF_PREFIX), compact_date(_col(d)), F.lit(UDIFF_SUFFIX))


def historical_archive_path(d: Column | str) -> Column:
    """Path of a session's legacy archive in the historical tree (year, month folders)."""
    d = _col(d)
    return F.concat(
        F.lit("historical/DERIVATIVES/"),
        F.date_format(d, "yyyy"),
        F.lit("/"),
        F.upper(F.date_format(d, "MMM")),
        F.lit("/"),
        legacy_archive_name(d),
    )

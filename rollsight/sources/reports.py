"""Report rows with their session, from a table or from landed CSV files.

A row's session is the date in the name of the file it came from, not its
``TradDt`` (one file is known to print the session before).  Rows of files
without a valid date in the name are set aside as ``undated``.  When a session
came in several files (a corrected ``..._F_0001.csv``), only the file whose name
sorts last counts; rows of the other files are set aside as ``superseded``.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollsight.functions.dates import base_name, session_from_name
from rollsight.functions.numeric import nan_to_null
from rollsight.schemas import DOUBLE_REPORT_COLUMNS, KEY_COLUMNS, REPORT_COLUMNS, REPORT_NAMES

UNDATED = "undated"
SUPERSEDED = "superseded"
NO_KEY_COLUMNS = "no_key_columns"


@dataclass(frozen=True)
class ReportRead:
    """Counting rows and the rows set aside, each with the same columns."""

    rows: DataFrame
    quarantine: DataFrame


def typed_report_columns(df: DataFrame) -> list[Column]:
    """Select the report columns by name and cast them; NaN becomes NULL.

    Binding by name makes the column order of a file irrelevant and lets extra
    columns pass unread.  Text that does not parse as the column's type (in CSV
    input) becomes NULL rather than failing the job.
    """
    cols = []
    for name, dtype in REPORT_COLUMNS:
        c = F.col(name).try_cast(dtype)
        if name in DOUBLE_REPORT_COLUMNS:
            c = nan_to_null(c)
        cols.append(c.alias(name))
    return cols


def file_sessions(df: DataFrame) -> DataFrame:
    """One row per landed file: ``source_file`` (as in the rows), its base name, session and status.

    Works on the distinct file names only, so the name parsing runs once per
    file instead of once per row.  The distinct step combines map-side; the
    result has one row per landed report file (a few per calendar day at
    most), which bounds it and makes it safe to broadcast.  ``reason`` is NULL
    for the counting file of a session, else ``undated`` or ``superseded``.
    """
    files = df.select("source_file").distinct()
    named = files.select(
        F.col("source_file"),
        base_name(F.col("source_file")).alias("base"),
        session_from_name(F.col("source_file")).alias("trade_date"),
    )
    tagged = named.select("*", F.max("base").over(Window.partitionBy("trade_date")).alias("counting_file"))
    return tagged.select(
        "source_file",
        "base",
        "trade_date",
        F.when(F.col("trade_date").isNull(), F.lit(UNDATED))
        .when(F.col("base") != F.col("counting_file"), F.lit(SUPERSEDED))
        .alias("reason"),
    )


def skip_sessions(files: DataFrame, sessions: list | None) -> DataFrame:
    """The per-file table without files of ``sessions`` (a list of dates, one per stored session).

    Written as an anti join against a small table of dates rather than a
    ``NOT IN`` filter: Catalyst would copy such a filter through the join on
    ``source_file`` onto every report row, re-parsing each row's file name.
    """
    if not sessions:
        return files
    return files.join(F.broadcast(dates_frame(files.sparkSession, sessions)), "trade_date", "left_anti")


def unstored_files(df: DataFrame, sessions: list) -> dict:
    """Name of the file that counts for each session other than ``sessions``, as ``{source_file: trade_date}``.

    One entry for each landed file at most, read from the name column alone.
    """
    files = skip_sessions(file_sessions(df).where("reason IS NULL"), sessions)
    return {r["source_file"]: r["trade_date"] for r in files.select("source_file", "trade_date").collect()}


def rows_of_files(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Report rows of the named files; the filter reaches the scan, so other files' rows are not read."""
    return df.where(F.col("source_file").isin(sorted(names)))


def dates_frame(spark: SparkSession, dates: list) -> DataFrame:
    """A one-column table ``trade_date`` of the given dates (one row per session)."""
    return spark.createDataFrame([(d,) for d in sorted(set(dates))], "trade_date date")


def resolve_sessions(df: DataFrame, extra: list[str] | None = None, skip: list | None = None) -> ReportRead:
    """Attach ``trade_date`` from ``source_file`` and split rows by whether they count.

    ``df`` holds raw report rows with a ``source_file`` name (and optionally
    ``landed_at``).  Output columns: ``trade_date, source_file`` (base name),
    the typed report columns, then ``extra`` columns; the quarantine adds
    ``reason``.  The per-file table is broadcast, so the rows are never shuffled
    for this step.  Sessions in ``skip`` (already stored) are left out of both.
    """
    extra = [c for c in (extra or []) if c in df.columns]
    df = df.drop("trade_date", "base", "reason", "counting_file")
    info = F.broadcast(skip_sessions(file_sessions(df), skip))
    joined = df.join(info, "source_file")
    cols = [
        F.col("trade_date"),
        F.col("base").alias("source_file"),
        *typed_report_columns(df),
        *[F.col(c) for c in extra],
    ]
    rows = joined.where(F.col("reason").isNull()).select(*cols)
    quarantine = joined.where(F.col("reason").isNotNull()).select(*cols, F.col("reason"))
    return ReportRead(rows, quarantine)


def report_rows(df: DataFrame, extra: list[str] | None = None, skip: list | None = None) -> DataFrame:
    """Counting report rows only (see :func:`resolve_sessions`)."""
    return resolve_sessions(df, extra, skip).rows


def dated_rows(df: DataFrame, skip: list | None = None) -> DataFrame:
    """Rows of every dated file (counting or not) with ``trade_date``, base-name ``source_file``
    and ``landed_at``; undated files and sessions in ``skip`` are left out."""
    df = df.drop("trade_date", "base", "reason", "counting_file")
    info = F.broadcast(skip_sessions(file_sessions(df), skip).where(F.col("trade_date").isNotNull()))
    return df.join(info, "source_file").select(
        F.col("trade_date"), F.col("base").alias("source_file"), F.col("landed_at"), *typed_report_columns(df)
    )


def select_sessions(rows: DataFrame, which: str = "all") -> DataFrame:
    """Counting rows of ``'all'`` sessions, the ``'latest'`` one, or one ``yyyyMMdd`` date.

    The latest session is a one-row aggregate and a date a one-row table, each
    broadcast into a semi join (a filter on ``trade_date`` would be copied onto
    every row as a parse of its file name).
    """
    if which == "all":
        return rows
    if which == "latest":
        newest = rows.agg(F.max("trade_date").alias("trade_date"))
        return rows.join(F.broadcast(newest), "trade_date", "left_semi")
    try:
        day = dt.datetime.strptime(which, "%Y%m%d").date() if re.fullmatch(r"\d{8}", which) else None
    except ValueError:
        day = None
    if day is None:
        return rows.limit(0)
    return rows.join(F.broadcast(dates_frame(rows.sparkSession, [day])), "trade_date", "left_semi")


def stock_future_rows(df: DataFrame) -> DataFrame:
    """Counting rows of stock futures (``FinInstrmTp == 'STF'``, exact)."""
    return report_rows(df).where(F.col("FinInstrmTp") == "STF")


# -- landed CSV files ---------------------------------------------------------

REPORT_GLOB = "BhavCopy_NSE_FO_*.csv"
HEADER_READERS = 16


def _header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file, read through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return [name.strip() for name in next(csv.reader([(line or "").lstrip("\ufeff")]), [])]


def report_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Column names of each file; only first lines are read, several files at a time."""
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        return dict(zip(paths, pool.map(lambda path: _header(spark, path), paths)))


def has_key_columns(header: list[str]) -> bool:
    """Whether rows under this header can be told apart by contract."""
    return set(KEY_COLUMNS) <= set(header)


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files under a folder, empty ones included: ``path, source_file, landed_at, size_bytes``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    files = []
    while found.hasNext():
        f = found.next()
        name = f.getPath().getName()
        if fnmatchcase(name, glob) and name[0] not in "._":
            files.append((f.getPath().toString(), name, f.getModificationTime(), f.getLen()))
    return spark.createDataFrame(files, "path string, source_file string, modified long, size_bytes long").select(
        "path", "source_file", F.timestamp_millis("modified").alias("landed_at"), "size_bytes"
    )


def landed_files(spark: SparkSession, folder: str, glob: str = REPORT_GLOB) -> DataFrame:
    """Landed report CSVs: ``path, source_file, trade_date, reason``.

    ``reason`` is NULL for the file that counts for its session, the one whose
    name sorts last among those with key columns.  Other files are not read:
    ``undated``, ``no_key_columns`` (an empty file has none either) or ``superseded``.
    """
    files = list_files(spark, folder, glob)
    headers = report_headers(spark, [r["path"] for r in files.select("path").collect()])
    keyed = spark.createDataFrame([(p, has_key_columns(h)) for p, h in headers.items()], "path string, keyed boolean")
    dated = files.join(keyed, "path").withColumn("trade_date", session_from_name(F.col("source_file")))
    counting = F.max(F.when(F.col("keyed"), F.col("source_file"))).over(Window.partitionBy("trade_date"))
    return dated.withColumn("counting", counting).select(
        "path",
        "source_file",
        "trade_date",
        F.when(F.col("trade_date").isNull(), F.lit(UNDATED))
        .when(~F.col("keyed"), F.lit(NO_KEY_COLUMNS))
        .when(F.col("source_file") != F.col("counting"), F.lit(SUPERSEDED))
        .alias("reason"),
    )


def read_report_csvs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw rows of report CSVs, with columns found by header name.

    Spark's CSV reader binds a schema by position, so files with the same header
    are read together and their columns then named.  Order, quotes around names
    and extra columns do not matter; a missing value column is NULL.  Files
    without key columns give no rows (:func:`landed_files` names them).  Empty
    cells are NULL and text such as the symbol ``NA`` stays text.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in report_headers(spark, paths).items():
        if has_key_columns(header):
            groups.setdefault(tuple(header), []).append(path)
    text = ", ".join(f"{name} string" for name in REPORT_NAMES)
    out = spark.createDataFrame([], f"{text}, source_file string, landed_at timestamp")
    for header, members in groups.items():
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        raw = spark.read.option("header", True).option("enforceSchema", True).schema(schema).csv(members)
        missing = F.lit(None).cast("string")
        out = out.unionByName(
            raw.select(
                *[(F.col(f"_c{header.index(n)}") if n in header else missing).alias(n) for n in REPORT_NAMES],
                F.col("_metadata.file_name").alias("source_file"),
                F.col("_metadata.file_modification_time").alias("landed_at"),
            )
        )
    return out


def read_landed_reports(spark: SparkSession, folder: str, glob: str = REPORT_GLOB) -> DataFrame:
    """Counting report rows of a landing folder; of the other files only the header is read."""
    paths = [r["path"] for r in landed_files(spark, folder, glob).where("reason IS NULL").collect()]
    return report_rows(read_report_csvs(spark, paths), extra=["landed_at"])

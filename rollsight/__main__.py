"""Command line: ``python -m rollsight <command> ...`` (run through spark-submit on a cluster).

Commands:

* ``job NAME --tables DIR --out PATH [--format parquet|csv|json] [--set NAME=VALUE ...]``  run one job of
  :mod:`rollsight.plans.jobs` over the tables in DIR and write its result; ``--set`` gives its parameters,
  such as ``date=20260325``, ``side=short`` or ``days=5``.
* ``jobs``  list the job names.
* ``refresh --tables DIR --warehouse DIR``  the scheduled refresh (history, picks, bundle).
* ``refresh-landing --landing DIR --tables DIR --warehouse DIR``  the same from a folder of report CSVs and archives,
  with an account of every file.
* ``coverage --landing DIR [--out PATH]``  the coverage audit of a landing folder.
* ``stream-history --landing DIR --store DIR --checkpoint DIR [--tables DIR]``  drain
  landed report CSVs into the history store (``--tables`` imports the stored wide history
  on the first run).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rollsight.plans import jobs


def _job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
    )


def _parameters(pairs: list[str]) -> dict[str, str | int]:
    """``NAME=VALUE`` texts as keyword arguments; whole numbers of up to 7 digits are numbers, so dates stay text."""
    named = dict(pair.split("=", 1) for pair in pairs)
    return {name: int(value) if value.isdigit() and len(value) < 8 else value for name, value in named.items()}


def _write(df, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one command; returns the exit code."""
    p = argparse.ArgumentParser(prog="rollsight")
    sub = p.add_subparsers(dest="cmd", required=True)
    j = sub.add_parser("job")
    j.add_argument("name", choices=_job_names())
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    j.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    j.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    sub.add_parser("jobs")
    f = sub.add_parser("refresh-landing")
    f.add_argument("--landing", required=True)
    f.add_argument("--tables", required=True)
    f.add_argument("--warehouse", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--tables", required=True)
    r.add_argument("--warehouse", required=True)
    c = sub.add_parser("coverage")
    c.add_argument("--landing", required=True)
    c.add_argument("--out")
    s = sub.add_parser("stream-history")
    s.add_argument("--landing", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--tables")
    args = p.parse_args(argv)

    if args.cmd == "jobs":
        print("\n".join(_job_names()))
        return 0

    from rollsight.session import build_session

    spark = build_session()
    if args.cmd == "job":
        _write(getattr(jobs, args.name)(spark, args.tables, **_parameters(args.set)), args.out, args.format)
    elif args.cmd == "refresh":
        from rollsight import catalog
        from rollsight.plans.refresh import refresh

        result = refresh(
            spark,
            catalog.read_table(spark, args.tables, catalog.REPORTS),
            catalog.read_table(spark, args.tables, catalog.STORED_HISTORY),
            args.warehouse,
        )
        print(result)
    elif args.cmd == "refresh-landing":
        from rollsight import catalog
        from rollsight.plans.landing import refresh_landing

        files = refresh_landing(spark, args.landing, catalog.read_table(spark, args.tables, catalog.STORED_HISTORY), args.warehouse)
        files.orderBy("trade_date", "file").show(max(1, files.count()), truncate=False)
    elif args.cmd == "coverage":
        from rollsight.plans.coverage import listing_of, report_coverage

        cov = report_coverage(listing_of(spark, args.landing))
        if args.out:
            _write(cov, args.out, "csv")
        else:
            cov.orderBy("trade_date").show(max(1, cov.count()), truncate=False)
    elif args.cmd == "stream-history":
        from rollsight import catalog
        from rollsight.plans.store import HistoryStore
        from rollsight.streaming.history import run_history_stream

        store = HistoryStore(spark, args.store)
        if args.tables:
            store.initialise_from_wide(catalog.read_table(spark, args.tables, catalog.STORED_HISTORY))
        rows = run_history_stream(spark, args.landing, store, args.checkpoint, fmt="csv")
        print(f"history rows: {rows.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""rollsight: end-of-day futures and options analytics on Spark.

The daily contract report of an exchange's derivatives segment is read as one
long DataFrame over all sessions.  From it the package computes each stock's
roll premium between its nearest expiries, keeps an incrementally extended
premium history, screens long and short build-up candidates, audits which
trading days have landed, and writes the results as Parquet, CSV and JSON.

Sub-packages:

* ``functions``  Column expressions (rounding, percentages, date spellings, classes).
* ``sources``    Readers for report tables and files, archives, stored state.
* ``operators``  DataFrame to DataFrame building blocks (expiry ranks, pivots, ranks).
* ``plans``      End-to-end jobs composed from the operators.
* ``sinks``      Writers for the tables and documents the jobs produce.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

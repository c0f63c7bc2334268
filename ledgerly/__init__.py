"""ledgerly: Spark jobs that clean messy business tables and answer questions about them.

The package is organised as:

* ``sources``   – declared schemas, typed readers (Parquet, CSV) and sinks.
* ``functions`` – reusable column expressions (exact ratios, calendar fields, sentinels).
* ``operators`` – composable DataFrame operators (cleaning, ranking, metrics,
  event sequences, packed lists).
* ``plans``     – the ready-made jobs per business area, each a pure function of
  DataFrames plus a ``*_job(spark, tables_dir)`` wrapper that reads the tables.
* ``streaming`` – Structured Streaming versions of the continuously maintained jobs.
"""

__version__ = "0.1.0"

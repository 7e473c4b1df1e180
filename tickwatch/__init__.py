"""tickwatch: daily-move anomaly detection on Spark.

The package turns differently shaped price feeds into one daily bar table,
measures each move against the instrument's own recent history and against
the other instruments of its market, scores the moves with a distributed
isolation forest, and serves the report queries as DataFrames.

Layout:

- ``functions``: column expressions (rounding, dates, symbols).
- ``sources``: readers and writers (tables, watchlists, JSON payloads,
  wide downloads, JDBC, the versioned table store).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: the layered jobs (bronze, silver, gold, reports, refreshes) and
  their ``(spark, tables_dir)`` runners.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""tidepool: event analytics on Spark DataFrames and Structured Streaming.

The library is a set of plain functions from DataFrames to DataFrames:

* ``tidepool.sources``   typed readers for the event feeds, files, message records and catalogs
* ``tidepool.operators`` keyed running aggregates, event-time windows, late-data rules,
  OVER frames, joins, top-N rankings, alerts and event-sequence patterns
* ``tidepool.functions`` column-level parsing and user-function helpers
* ``tidepool.sinks``     idempotent writers (CSV folders, JDBC upserts, key-value and index stores)
* ``tidepool.streaming`` the same jobs on ``readStream`` with watermarks and keyed state
* ``tidepool.plans``     ready-made jobs over a folder of feed tables, each ``(spark, tables_dir)``
"""

__version__ = "0.1.0"

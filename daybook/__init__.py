"""daybook: daily snapshots, warehouse loading and reporting on Spark DataFrames.

The library copies source tables and an order-line feed into dated Parquet
snapshots, loads them into typed warehouse tables (de-duplication, upserts,
surrogate keys, integrity checks), reprocesses ranges of dates as single
Spark jobs, and publishes a priced order-line report and a run summary.

Sub-packages:

* ``functions`` -- column expressions (typed conversion, amounts, text tidying).
* ``sources``   -- reads and writes: snapshots, versioned tables, CSV/JSON, JDBC.
* ``operators`` -- generic DataFrame operators (dedup, upsert, keys, checks).
* ``plans``     -- the jobs: daily run, backfill, catch-up, reports, analytics.
* ``streaming`` -- Structured Streaming versions of the feed and order loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

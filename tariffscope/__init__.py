"""Mobile subscriber usage and billing analytics on Spark.

Turns call, data-session and message records into monthly usage per
subscriber, prices that usage against each plan's allowances and reports on
the bills: overspending by plan, deviation from peers, month-over-month
trends, revenue roll-ups, data-quality audits and reproducible table
generation.  Every job is a composition of DataFrame operations.

Layout:

* ``sources``   -- declared schemas, table loading, ingestion and upserts
* ``functions`` -- column expressions (months, exact means, hash draws)
* ``operators`` -- the queries, as functions from DataFrames to DataFrames
* ``plans``     -- runnable jobs taking ``(spark, base_dir)`` and writing tables
* ``streaming`` -- Structured Streaming versions of ingestion and usage jobs
"""

__version__ = "0.1.0"

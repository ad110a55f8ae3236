"""Loading delivered feeds into the billing tables, safely resumable.

A feed is read with its declared schema and folded to one row per id (the
earliest delivery).  Loads are written so that a stop at any point, followed
by a rerun, neither loses nor duplicates a record:

* ``append_new_ids`` appends ids that the table does not hold yet, and earlier
  deliveries of those it does.  Spark's file commit makes a failed job's files
  invisible, and a rerun skips whatever a previous run committed.  Reading folds the
  table to the earliest delivery of each id, so batches may come in any order.
* ``reload_sessions`` empties the session table and loads it again, as the
  source does; the new content is complete beside the table before it is replaced,
  so a rerun can finish what a stop left half done.
* ``upsert_subscribers`` merges an extract into the current-subscriber table
  with the latest ``updated_at`` winning, so order and repeats do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.sources.schemas import INTERNET, SCHEMAS, USERS
from tariffscope.sources.storage import replace_table, restore_table, table_exists
from tariffscope.sources.tables import current_subscribers, distinct_versions, first_deliveries


def read_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A delivered feed read with the table's declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_if_exists(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    restore_table(spark, path)
    return spark.read.schema(SCHEMAS[table]).parquet(path) if table_exists(spark, path) else None


def append_new_ids(feed: DataFrame, table_path: str, table: str) -> DataFrame:
    """Append what ``feed`` adds to the table at ``table_path``: new ids and earlier deliveries.

    Returns the table read back, with one row per id.
    """
    spark = feed.sparkSession
    batch = first_deliveries(feed)
    existing = read_if_exists(spark, table_path, table)
    if existing is not None:
        held = existing.select(F.col("id").alias("_id"), F.col("loaded_at").alias("_at"))
        batch = batch.join(held, (F.col("id") == F.col("_id")) & (F.col("_at") <= F.col("loaded_at")), "left_anti")
    batch.select(*SCHEMAS[table].fieldNames()).write.mode("append").parquet(table_path)
    return first_deliveries(spark.read.schema(SCHEMAS[table]).parquet(table_path)).select(*SCHEMAS[table].fieldNames())


def reload_sessions(feed: DataFrame, users: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Empty the session table and load the feed again, one row per id;
    sessions of unknown subscribers go to the quarantine with a reason.

    Returns the session table read back.
    """
    spark = feed.sparkSession
    sessions = first_deliveries(feed)
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    flagged = sessions.join(known, "user_id", "left")
    unknown = F.col("user_id").isNotNull() & F.col("_known").isNull()
    replace_table(flagged.filter(~unknown).select(*INTERNET.fieldNames()), table_path)
    replace_table(
        flagged.filter(unknown).select(*INTERNET.fieldNames(), F.lit("unknown_user").alias("reason")),
        quarantine_path,
    )
    return spark.read.schema(INTERNET).parquet(table_path)


def upsert_subscribers(extract: DataFrame, table_path: str) -> DataFrame:
    """Merge extract rows so each user_id keeps its latest version.

    Returns the subscriber table read back.
    """
    spark = extract.sparkSession
    existing = read_if_exists(spark, table_path, "users")
    rows = extract.select(*USERS.fieldNames())
    if existing is not None:
        rows = existing.unionByName(rows)
    replace_table(current_subscribers(rows), table_path)
    return spark.read.schema(USERS).parquet(table_path)


def load_subscriber_versions(extract: DataFrame, table_path: str) -> DataFrame:
    """Append the versions that the table at ``table_path`` doesn't hold yet; return the table, each version once."""
    spark = extract.sparkSession
    versions = distinct_versions(extract)
    existing = read_if_exists(spark, table_path, "users")
    if existing is not None:
        versions = versions.join(existing.select("user_id", "updated_at"), ["user_id", "updated_at"], "left_anti")
    versions.select(*USERS.fieldNames()).write.mode("append").parquet(table_path)
    return distinct_versions(spark.read.schema(USERS).parquet(table_path))


_FIRST = "SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1"

INGEST_CALLS_SQL = _FIRST.format(t="calls")
INGEST_MESSAGES_SQL = _FIRST.format(t="messages")
INGEST_DATA_SESSIONS_SQL = (
    f"SELECT * FROM ({_FIRST.format(t='internet')}) "
    "WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM users)"
)
UPSERT_SUBSCRIBERS_SQL = (
    "SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1"
)

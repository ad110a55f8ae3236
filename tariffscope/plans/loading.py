"""Loading jobs: delivered feeds into the billing tables under an output folder.

Each job writes to ``out_dir`` (by default a folder under the session's
checkpoint or warehouse directory, named for the job and its input) and
returns the loaded table.  Rerunning a job over the same feed leaves the
table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators.history import subscriber_periods
from tariffscope.sources import ingest
from tariffscope.sources.catalog import with_catalog_plans
from tariffscope.sources.storage import job_dir, replace_table
from tariffscope.sources.tables import load_tables, read_table, table_path


def _load(spark: SparkSession, base_dir: str, table: str, job: str, out_dir: str | None) -> DataFrame:
    feed = ingest.read_feed(spark, table_path(base_dir, table), table)
    target = table_path(job_dir(spark, job, base_dir, out_dir), table)
    return ingest.append_new_ids(feed, target, table)


def ingest_calls(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, base_dir, "calls", "ingest_calls", out_dir)


def ingest_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _load(spark, base_dir, "messages", "ingest_messages", out_dir)


def ingest_data_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the session table; unknown subscribers' sessions are quarantined."""
    feed = ingest.read_feed(spark, table_path(base_dir, "internet"), "internet")
    root = job_dir(spark, "ingest_data_sessions", base_dir, out_dir)
    users = load_tables(spark, base_dir).users
    return ingest.reload_sessions(feed, users, table_path(root, "internet"), table_path(root, "quarantine"))


def load_tariff_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the price list with the operator's two plans added, keeping the plans it holds."""
    target = table_path(job_dir(spark, "load_tariff_catalog", base_dir, out_dir), "tariffs")
    plans = with_catalog_plans(read_table(spark, base_dir, "tariffs")).coalesce(1)
    replace_table(plans, target)
    return spark.read.schema(plans.schema).parquet(target)


def upsert_subscribers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    extract = ingest.read_feed(spark, table_path(base_dir, "users"), "users")
    target = table_path(job_dir(spark, "upsert_subscribers", base_dir, out_dir), "users")
    return ingest.upsert_subscribers(extract, target)


def subscriber_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add an extract to the subscriber versions and write the history table that follows from all of them."""
    extract = ingest.read_feed(spark, table_path(base_dir, "users"), "users")
    folder = job_dir(spark, "subscriber_history", base_dir, out_dir)
    periods = subscriber_periods(ingest.load_subscriber_versions(extract, table_path(folder, "versions")))
    replace_table(periods, table_path(folder, "history"))
    return spark.read.schema(periods.schema).parquet(table_path(folder, "history"))

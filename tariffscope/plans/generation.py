"""Table generation, sampling and id assignment as runnable jobs.

Generators read the given tables for their sizes (or their subscribers), so
the generated tables grow with the input.  Pinned ``as_of`` and ``seed``
make every run reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.operators import generate
from tariffscope.sources.catalog import tariff_catalog
from tariffscope.sources.storage import job_dir, replace_table, write_table
from tariffscope.sources.tables import load_tables, read_table, table_path

AS_OF = dt.date(2025, 1, 1)
SEED = 42


def generate_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many subscribers as ``users`` has distinct ids, by the fixed rules."""
    n = load_tables(spark, base_dir).users.select("user_id").distinct().count()
    return generate.generate_subscribers(spark, n)


def generate_calls(spark: SparkSession, base_dir: str, callers: int = 140, as_of: dt.date = AS_OF,
                   seed: int = SEED) -> DataFrame:
    """As many calls as ``calls`` has rows, spread over random callers."""
    n = load_tables(spark, base_dir).calls.count()
    return generate.generate_calls(spark, n, callers, as_of, seed)


def _numbered(rows: DataFrame, day: str, path: str) -> DataFrame:
    """``rows`` with consecutive ids in the order of subscriber and ``day``, so that every run gives the same."""
    return generate.number_places(write_table(generate.place_in_order(rows, "user_id", day), path))


def generate_messages(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, seed: int = SEED,
                      max_users: int | None = 500, max_rows: int | None = 1000, out_dir: str | None = None) -> DataFrame:
    """Messages of random subscribers in the ten days before ``as_of``."""
    users = read_table(spark, base_dir, "users")
    rows = generate.generate_messages(users, as_of, seed, max_users=max_users, max_rows=max_rows)
    return _numbered(rows, "message_date", table_path(job_dir(spark, "generate_messages", base_dir, out_dir), "messages_drawn"))


def generate_data_sessions(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, seed: int = SEED,
                           max_users: int | None = 300, out_dir: str | None = None) -> DataFrame:
    """Sessions of sampled subscribers, replacing the session table's content."""
    folder = job_dir(spark, "generate_data_sessions", base_dir, out_dir)
    rows = generate.generate_data_sessions(read_table(spark, base_dir, "users"), as_of, seed, max_users=max_users)
    sessions, path = _numbered(rows, "session_date", table_path(folder, "sessions_drawn")), table_path(folder, "internet")
    replace_table(sessions, path)
    return spark.read.schema(sessions.schema).parquet(path)


def sample_subscribers_fixed_size(spark: SparkSession, base_dir: str, k: int = 100, seed: int = SEED) -> DataFrame:
    return generate.sample_subscribers_fixed_size(load_tables(spark, base_dir).users, k, seed)


def sample_subscribers_bernoulli(spark: SparkSession, base_dir: str, p: float = 0.8, seed: int = SEED) -> DataFrame:
    return generate.sample_subscribers_bernoulli(load_tables(spark, base_dir).users, p, seed)


def sample_subscribers_stratified(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    return generate.sample_subscribers_stratified(load_tables(spark, base_dir).users, seed)


def assign_surrogate_ids(spark: SparkSession, base_dir: str, start: int = 1) -> DataFrame:
    """Every message row renumbered ``start`` onwards."""
    return generate.assign_surrogate_ids(load_tables(spark, base_dir).messages, start)


def seed_demo_dataset(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, seed: int = SEED,
                      callers: int = 140, out_dir: str | None = None) -> DataFrame:
    """The whole load step, as large as the subscribers and calls under ``base_dir``.

    Writes the price list, subscribers and calls, then messages and sessions drawn from the
    subscribers just written; every table is replaced.  Returns one row per table with its row count.
    """
    given = load_tables(spark, base_dir)
    subscribers, calls = given.users.select("user_id").distinct().count(), given.calls.count()
    folder = job_dir(spark, "seed_demo_dataset", base_dir, out_dir)

    def load(name: str, rows: DataFrame) -> DataFrame:
        replace_table(rows, table_path(folder, name))
        return spark.read.schema(rows.schema).parquet(table_path(folder, name))

    tables = {
        "tariffs": load("tariffs", tariff_catalog(spark).coalesce(1)),
        "users": load("users", generate.generate_subscribers(spark, subscribers)),
        "calls": load("calls", generate.generate_calls(spark, calls, callers, as_of, seed)),
    }
    users = tables["users"].withColumn("updated_at", F.lit(as_of).cast("timestamp_ntz"))
    for name, day, rows in [
        ("messages", "message_date", generate.generate_messages(users, as_of, seed, max_users=None, max_rows=None)),
        ("internet", "session_date", generate.generate_data_sessions(users, as_of, seed, max_users=None)),
    ]:
        tables[name] = load(name, _numbered(rows, day, table_path(f"{folder}/drawn", name)))
    counts = [(name, table.count()) for name, table in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")

"""Reading the billing tables and the two views every job starts from.

* ``first_deliveries`` -- a usage feed with one row per id (a record can be
  delivered more than once; every delivery carries the same date, amount and
  user, so the id's values plus its earliest ``loaded_at`` describe it).
* ``current_subscribers`` -- the subscriber extract with one row per
  ``user_id``: the version with the latest ``updated_at``.

Both are keyed on a well-spread key (``id`` or ``user_id``), so no
single task ever sees a hot subscriber's whole history.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tariffscope.sources.schemas import CONTACTS, SCHEMAS, USERS


@dataclass(frozen=True)
class BillingTables:
    """The five billing tables as lazy DataFrames."""

    tariffs: DataFrame
    users: DataFrame
    calls: DataFrame
    internet: DataFrame
    messages: DataFrame

    def feed(self, service: str) -> DataFrame:
        return getattr(self, service)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str) -> BillingTables:
    """Lazily open the five tables stored under ``base_dir``."""
    return BillingTables(**{name: read_table(spark, base_dir, name) for name in SCHEMAS})


def load_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of contacts with customer service stored under ``base_dir``."""
    return spark.read.schema(CONTACTS).parquet(table_path(base_dir, "contacts"))


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per usage id: the values of its earliest delivery.

    A feed should carry the same values on every delivery of an id, but a
    redelivery can arrive damaged (an amount lost in transit); the first
    delivery is the record of the event.
    """
    return earliest_rows(feed, ["id"])


def earliest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of each ``key`` that was loaded first.

    Redeliveries are few, so combining them before the shuffle would save little, while its
    buffers carry the order beside each value.  The rows go through the shuffle as they are,
    and are then sorted by key.  Rows that tie on the key and ``loaded_at`` are promised to be copies.
    """
    in_order = Window.partitionBy(*key).orderBy(F.col("loaded_at").asc_nulls_last())
    return rows.withColumn("_repeated", F.lag(F.lit(True)).over(in_order)).where("_repeated IS NULL").drop("_repeated")


def current_subscribers(users: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The latest version of each subscriber (greatest ``updated_at``).

    Rows sharing ``user_id`` and ``updated_at`` are identical, so ties cannot
    conflict.  ``max_by`` keeps this a single partial-then-final aggregation.
    ``columns`` names the subscriber columns to keep besides ``user_id`` and
    ``updated_at`` (all by default); the scan then reads only those, since
    the optimizer does not prune fields inside the aggregated struct.  When
    every kept column is fixed-width (ages and dates), each gets its own
    ``max_by`` and the fold runs as a hash aggregation; text columns need
    the struct, whose variable-width buffer makes Spark sort instead.
    """
    keep = USERS.fieldNames() if columns is None else columns
    others = [c for c in USERS.fieldNames() if c in keep and c not in ("user_id", "updated_at")]
    newest = F.max("updated_at").alias("updated_at")
    if all(not isinstance(USERS[c].dataType, StringType) for c in others):
        latest = [F.max_by(F.col(c), F.col("updated_at")).alias(c) for c in others]
        return users.groupBy("user_id").agg(*latest, newest).select("user_id", *others, "updated_at")
    row = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("updated_at"))
    return (
        users.groupBy("user_id")
        .agg(row.alias("_row"), newest)
        .select("user_id", *[F.col(f"_row.{c}").alias(c) for c in others], "updated_at")
    )


def distinct_versions(extract: DataFrame) -> DataFrame:
    """Each subscriber version (``user_id`` and ``updated_at``) once; its copies are equal."""
    return extract.dropDuplicates(["user_id", "updated_at"])

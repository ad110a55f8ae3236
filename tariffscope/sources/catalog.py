"""Declaring the billing tables and loading the operator's price list.

Tables are Parquet folders under a base folder (``<name>.parquet``).  The
declaration records each table's columns and key; key and reference rules
are checked by the audits in :mod:`tariffscope.operators.quality`, since
Parquet tables do not enforce them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tariffscope.sources.schemas import SCHEMAS, TARIFFS
from tariffscope.sources.storage import path_exists, replace_table, restore_table, table_exists
from tariffscope.sources.tables import table_path

# The operator's price list as the source fixes it: name, messages, MB and
# minutes included, monthly fee, then the price per GB, per message and per
# minute above the allowance.
TARIFF_CATALOG = [
    ("Online", 50, 61440, 100, 750, Decimal("100.00"), Decimal("3.00"), Decimal("1.00")),
    ("Black", 1000, 51200, 1200, 1000, Decimal("50.00"), Decimal("1.00"), Decimal("0.50")),
]


def declared_columns(spark: SparkSession) -> DataFrame:
    """One row per declared column: table, column, Spark type, position, key flag.

    Times carry no zone and are declared as plain ``timestamp``.
    """
    rows = [
        (table, field.name, field.dataType.simpleString().removesuffix("_ntz"), pos, pos == 1)
        for table, schema in SCHEMAS.items()
        for pos, field in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int, is_key boolean"
    )


def create_billing_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare the five tables under ``base_dir``: recreate ``users`` empty,
    create the others only when absent (keeping their rows)."""
    for name, schema in SCHEMAS.items():
        path = table_path(base_dir, name)
        if name == "users" or not (path_exists(spark, path) and table_exists(spark, path)):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return declared_columns(spark)


def tariff_catalog(spark: SparkSession) -> DataFrame:
    """The fixed two-plan price list with its declared types."""
    return spark.createDataFrame(TARIFF_CATALOG, TARIFFS)


def with_catalog_plans(tariffs: DataFrame) -> DataFrame:
    """``tariffs`` with the operator's plans added; a plan of the same name takes their values.

    Names are compared exactly, and every other plan stays as it is.
    """
    plans = tariff_catalog(tariffs.sparkSession)
    return tariffs.select(*TARIFFS.fieldNames()).join(plans, "tariff_name", "left_anti").unionByName(plans)


def load_tariff_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the operator's plans to the tariffs table under ``base_dir``, creating it if there is none."""
    path = table_path(base_dir, "tariffs")
    restore_table(spark, path)
    held = spark.read.schema(TARIFFS).parquet(path) if table_exists(spark, path) else tariff_catalog(spark)
    replace_table(with_catalog_plans(held).coalesce(1), path)
    return spark.read.schema(TARIFFS).parquet(path)

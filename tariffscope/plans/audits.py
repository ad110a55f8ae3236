"""Data-quality audits as runnable jobs over a folder of billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import numbering, quality
from tariffscope.sources.tables import load_tables


def primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.primary_key_violations(load_tables(spark, base_dir))


def foreign_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.foreign_key_violations(load_tables(spark, base_dir))


def length_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.length_violations(load_tables(spark, base_dir).users)


def tariff_name_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.tariff_name_mismatches(load_tables(spark, base_dir))


def subscriber_date_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.subscriber_date_conflicts(load_tables(spark, base_dir).users)


def usage_outside_subscription(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.usage_outside_subscription(load_tables(spark, base_dir))


def usage_dated_after_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.usage_dated_after_arrival(load_tables(spark, base_dir))


def unbilled_usage_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unbilled_usage_reconciliation(load_tables(spark, base_dir))


def missing_usage_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return numbering.missing_usage_ids(load_tables(spark, base_dir))

"""Billing and revenue jobs over a folder of billing tables.

``monthly_bills`` writes the bills table; the revenue reports compute the
bills on the fly from the same tables, so every report sees one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import billing, charges, revenue
from tariffscope.sources.storage import job_dir, replace_table, restore_table
from tariffscope.sources.tables import load_tables


def bill_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.bill_details(load_tables(spark, base_dir))


def monthly_bills(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the bills and write them as the bills table, replacing earlier bills.

    Returns the written table read back.
    """
    path = job_dir(spark, "monthly_bills", base_dir, out_dir)
    bills = billing.monthly_bills(load_tables(spark, base_dir))
    replace_table(bills, path)
    return spark.read.schema(bills.schema).parquet(path)


def refresh_monthly_bills(spark: SparkSession, base_dir: str, bills_path: str, cutoff) -> DataFrame:
    """Rebill the subscriber-months touched by deliveries at or after ``cutoff``
    and merge them into the bills table at ``bills_path``.

    Rerunning with the same cutoff leaves the table as it is.  Returns the
    written table read back.
    """
    restore_table(spark, bills_path)
    stored = spark.read.parquet(bills_path)
    merged = billing.refresh_bills(load_tables(spark, base_dir), stored, cutoff)
    replace_table(merged, bills_path)
    return spark.read.schema(merged.schema).parquet(bills_path)


def revenue_by_tariff_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_by_tariff_month(bill_details(spark, base_dir))


def revenue_rollup_city_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_rollup_city_tariff(bill_details(spark, base_dir))


def best_tariff_per_subscriber_month(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = load_tables(spark, base_dir)
    return revenue.best_tariff_per_subscriber_month(billing.monthly_bills(tables), tables.tariffs)


def tariff_switch_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = load_tables(spark, base_dir)
    return revenue.tariff_switch_savings(billing.monthly_bills(tables), tables.tariffs)


def rebill_with_price_change(spark: SparkSession, base_dir: str, rate_pct: float = 10,
                             fee_pct: float = 0) -> DataFrame:
    return revenue.rebill_with_price_change(bill_details(spark, base_dir), rate_pct, fee_pct)


def overage_streaks(spark: SparkSession, base_dir: str, min_months: int = 3) -> DataFrame:
    return revenue.overage_streaks(bill_details(spark, base_dir), min_months)


def monthly_kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = load_tables(spark, base_dir)
    return revenue.monthly_kpi_summary(billing.bill_details(tables), tables.users)


def usage_percentiles_by_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.usage_percentiles_by_tariff(bill_details(spark, base_dir))


def approx_data_quantiles_by_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.approx_data_quantiles_by_tariff(bill_details(spark, base_dir))


def late_usage_adjustments(spark: SparkSession, base_dir: str, close_days: int = 5) -> DataFrame:
    return revenue.late_usage_adjustments(load_tables(spark, base_dir), close_days)


def itemised_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return charges.itemised_charges(load_tables(spark, base_dir))


def monthly_revenue_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return charges.monthly_revenue_bridge(billing.bill_details(load_tables(spark, base_dir), attributes=()))


def plan_change_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return charges.plan_change_corrections(load_tables(spark, base_dir))


def issue_monthly_invoices(spark: SparkSession, base_dir: str, close_days: int = 5, out_dir: str | None = None) -> DataFrame:
    """Write the invoices table.  What arrives after a month's close changes no invoice up to that month."""
    path = job_dir(spark, "issue_monthly_invoices", base_dir, out_dir)
    invoices = charges.monthly_invoices(load_tables(spark, base_dir), close_days)
    replace_table(invoices, path)
    return spark.read.schema(invoices.schema).parquet(path)

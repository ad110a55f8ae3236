"""The subscriber analysis as runnable jobs over a folder of billing tables.

Each function takes ``(spark, base_dir)``, opens the five tables stored
under ``base_dir`` and returns the report as a lazy DataFrame.  The
per-subscriber monthly aggregations read each usage feed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.functions.columns import ceil_long
from tariffscope.operators import billing, reports, usage
from tariffscope.sources.scratch import Scratch
from tariffscope.sources.storage import job_dir, write_table
from tariffscope.sources.tables import BillingTables, current_subscribers, load_tables, table_path


def subscriber_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return reports.subscriber_preview(load_tables(spark, base_dir).users, n)


def subscribers_missing_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.subscribers_missing_fields(load_tables(spark, base_dir).users)


def active_subscriber_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.active_subscriber_ratio(load_tables(spark, base_dir).users)


def multi_tariff_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.multi_tariff_subscribers(load_tables(spark, base_dir).users)


def invalid_calls(spark: SparkSession, base_dir: str, match: str = "any") -> DataFrame:
    return reports.invalid_calls(load_tables(spark, base_dir).calls, match)


def call_duration_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.call_duration_range(load_tables(spark, base_dir).calls)


def monthly_call_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.monthly_call_minutes(load_tables(spark, base_dir).calls)


def monthly_call_tenths(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.monthly_call_tenths(load_tables(spark, base_dir).calls)


def monthly_data_mb(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.monthly_data_mb(load_tables(spark, base_dir).internet)


def monthly_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.monthly_messages(load_tables(spark, base_dir).messages)


def monthly_dated_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.monthly_dated_messages(load_tables(spark, base_dir).messages)


def top_monthly_data_gb(spark: SparkSession, base_dir: str, k: int | None = 5) -> DataFrame:
    return usage.top_monthly_data_gb(load_tables(spark, base_dir).internet, k)


def activity_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.activity_months(load_tables(spark, base_dir))


def monthly_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.monthly_usage(load_tables(spark, base_dir))


def plan_overage(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.plan_overage(load_tables(spark, base_dir))


def bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills of every subscriber-month, not written anywhere."""
    return billing.monthly_bills(load_tables(spark, base_dir))


def tariff_overspend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per plan: overspending active subscribers, mean bill, mean excess charge."""
    details = billing.bill_details(load_tables(spark, base_dir), attributes=("churn_date",))
    return reports.tariff_overspend_summary(details)


def bill_vs_tariff_average(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each bill against the mean of its plan and month.

    Bills and means are written to the job folder, so the feeds are folded once
    and the bills are not shuffled on plan and month, which are few and uneven.
    """
    folder = job_dir(spark, "bill_vs_tariff_average", base_dir, out_dir)
    written = write_table(bills(spark, base_dir), table_path(folder, "bills"))
    means = write_table(reports.bill_means(written), table_path(folder, "means"))
    return reports.bill_vs_tariff_average(written, means)


def _beside_month_mean(spark: SparkSession, folder: str, monthly: DataFrame, value: str, scale_in: int,
                       mean_name: str) -> DataFrame:
    """A monthly metric beside the mean of its month.

    The months and their means are written to the job folder: months are few, and rows shuffled by
    them would end in as many tasks.
    """
    written = write_table(monthly, table_path(folder, "monthly"))
    means = write_table(reports.month_means(written, value, scale_in, mean_name), table_path(folder, "means"))
    return reports.month_average_report(written, means, value, mean_name)


def calls_vs_month_average(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = job_dir(spark, "calls_vs_month_average", base_dir, out_dir)
    monthly = usage.monthly_call_minutes(load_tables(spark, base_dir).calls)
    return _beside_month_mean(spark, folder, monthly, "month_duration", 0, "avg_duration_by_month")


def data_vs_month_average(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = job_dir(spark, "data_vs_month_average", base_dir, out_dir)
    monthly = usage.monthly_data_mb(load_tables(spark, base_dir).internet)
    return _beside_month_mean(spark, folder, monthly, "month_mb_traffic", 2, "avg_traffic_by_month")


def messages_vs_month_average(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = job_dir(spark, "messages_vs_month_average", base_dir, out_dir)
    monthly = usage.monthly_messages(load_tables(spark, base_dir).messages)
    return _beside_month_mean(spark, folder, monthly, "month_sms", 0, "avg_sms_by_month")


def data_usage_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = usage.monthly_data_mb(load_tables(spark, base_dir).internet)
    return reports.data_usage_trend(monthly)


def current_subscriber_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The subscriber extract reduced to each subscriber's latest version."""
    return current_subscribers(load_tables(spark, base_dir).users)


def analysis_reports(tables: BillingTables, scratch: Scratch) -> dict[str, DataFrame]:
    """The fifteen reports of the subscriber analysis, with default parameters, over one set of tables.

    Monthly totals, bills and means are written to ``scratch`` once and shared by the reports.
    """
    totals = scratch.keep(usage.monthly_totals(usage.usage_records(tables)), "totals")
    minutes = usage.service_months(totals, "calls", ceil_long("minutes"), "month_duration")
    tenths = usage.service_months(totals, "calls", ceil_long(F.col("minutes") * F.lit(10)), "month_duration")
    mb = usage.service_months(totals, "internet", F.col("mb"), "month_mb_traffic")
    sms = usage.service_months(totals, "messages", F.col("records"), "month_sms")
    dated = F.when(F.col("dt_month").isNotNull(), F.col("records")).otherwise(F.lit(0))
    subscribers = billing.priced_subscribers(tables, ("churn_date",))
    details = scratch.keep(billing.bill_details_from_usage(usage.monthly_usage_from_totals(totals), subscribers), "bills")

    def beside_mean(monthly: DataFrame, value: str, scale_in: int, mean_name: str) -> DataFrame:
        means = scratch.keep(reports.month_means(monthly, value, scale_in, mean_name), mean_name)
        return reports.month_average_report(monthly, means, value, mean_name)

    return {
        "subscriber_preview": reports.subscriber_preview(tables.users),
        "subscribers_missing_fields": reports.subscribers_missing_fields(tables.users),
        "active_subscriber_ratio": reports.active_subscriber_ratio(tables.users),
        "multi_tariff_subscribers": reports.multi_tariff_subscribers(tables.users),
        "invalid_calls": reports.invalid_calls(tables.calls),
        "call_duration_range": reports.call_duration_range(tables.calls),
        "monthly_call_tenths": tenths,
        "top_monthly_data_gb": usage.heaviest_months(mb),
        "monthly_dated_messages": usage.service_months(totals, "messages", dated, "month_sms"),
        "tariff_overspend_summary": reports.tariff_overspend_summary(details),
        "bill_vs_tariff_average": reports.bill_vs_tariff_average(
            details, scratch.keep(reports.bill_means(details), "bill_means")),
        "calls_vs_month_average": beside_mean(minutes, "month_duration", 0, "avg_duration_by_month"),
        "data_vs_month_average": beside_mean(mb, "month_mb_traffic", 2, "avg_traffic_by_month"),
        "messages_vs_month_average": beside_mean(sms, "month_sms", 0, "avg_sms_by_month"),
        "data_usage_trend": reports.data_usage_trend(mb),
    }


def publish_analysis_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each analysis report to its own table under ``out_dir``,
    replacing earlier output; return (report_name, row_count) per report.

    The five tables are opened once, so their file listings are fixed before
    the first report runs and every report reads the same snapshot.
    """
    root = job_dir(spark, "publish_analysis_reports", base_dir, out_dir)
    scratch = Scratch(spark, "analysis")
    counts = []
    for name, report in analysis_reports(load_tables(spark, base_dir), scratch).items():
        counts.append((name, write_table(report, table_path(root, name)).count()))
    return scratch.finish(spark.createDataFrame(counts, "report_name string, row_count bigint"), "counts")

"""Invariants of the bills and reports, independence from partitioning,
empty inputs, and the shape of the billing plan."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tariffscope.operators import quality
from tariffscope.plans import analysis, basics, insights
from tariffscope.plans import revenue as revenue_jobs
from tariffscope.sources.schemas import SCHEMAS
from tariffscope.sources.tables import current_subscribers, load_tables
from tests.compare import rows_of
from tests.conftest import data_dir


def test_deviations_sum_to_about_zero(spark):
    out = analysis.calls_vs_month_average(spark, data_dir("sf0.01")).collect()
    totals, counts = defaultdict(float), Counter()
    for r in out:
        if r.deviation is None:
            continue
        totals[r.dt_month] += float(r.deviation)
        counts[r.dt_month] += 1
    for month, total in totals.items():
        # Each deviation is rounded to 2 places from an exact mean.
        assert abs(total) <= 0.005 * counts[month] + 1e-9


@pytest.mark.parametrize("job", [
    analysis.monthly_usage, revenue_jobs.monthly_kpi_summary, insights.top_data_users_per_month,
    analysis.bill_vs_tariff_average,
])
def test_results_do_not_depend_on_partitioning(spark, job):
    base = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = Counter(rows_of(job(spark, base)))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = Counter(rows_of(job(spark, base)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_empty_tables_give_empty_results(spark, scratch_dir):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    jobs = [analysis.monthly_usage, analysis.plan_overage, analysis.tariff_overspend_summary,
            analysis.bill_vs_tariff_average, analysis.data_usage_trend, revenue_jobs.revenue_by_tariff_month,
            revenue_jobs.usage_percentiles_by_tariff, insights.cohort_retention, basics.fn_series,
            basics.agg_avg]
    for job in jobs:
        assert job(spark, scratch_dir).count() == 0, job.__name__


def _plan(df) -> str:
    """The executed plan after adaptive re-planning (its final form only)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [
    analysis.tariff_overspend_summary, analysis.data_usage_trend, revenue_jobs.tariff_switch_savings,
    insights.usage_trend_all_services, insights.daily_usage_by_city,
])
def test_reports_run_no_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_usage_fold_is_a_hash_aggregation(spark):
    plan = _plan(analysis.monthly_usage(spark, data_dir("sf0.01")).select(F.col("user_id")))
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("columns", [(), ("tariff",), ("reg_date", "churn_date"), ("age", "churn_date", "city")])
def test_narrowed_subscriber_fold_matches_the_full_one(spark, columns):
    users = load_tables(spark, data_dir("odd")).users
    keep = ["user_id", *columns, "updated_at"]
    full = Counter(rows_of(current_subscribers(users).select(*keep)))
    narrow = Counter(rows_of(current_subscribers(users, columns).select(*keep)))
    assert narrow == full


def test_fixed_width_subscriber_fold_is_a_hash_aggregation(spark):
    users = load_tables(spark, data_dir("sf0.01")).users
    plan = _plan(current_subscribers(users, ("age", "reg_date", "churn_date")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_key_audit_shuffles_whole_rows_once(spark):
    rows = [(None, 1), (None, 1), (None, 2), (5, 1), (6, 1), (6, 1), (7, 1), (7, 2), (7, 2)]
    found = quality.key_violations(spark.createDataFrame(rows, "id bigint, amount int"), "calls", "id")
    assert {tuple(r)[1:] for r in found.collect()} == {(None, 3, 2), ("6", 2, 1), ("7", 3, 2)}
    first_step = found._jdf.queryExecution().optimizedPlan().toString().splitlines()[-3:]
    assert not any("Aggregate" in line for line in first_step)

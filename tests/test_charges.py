"""Laws of single charges, invoices, gaps in numbering and the subscriber history."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tariffscope.operators import charges, numbering
from tariffscope.plans import loading
from tariffscope.sources.tables import load_tables
from tests.conftest import data_dir


def test_gaps_are_found_between_ids_of_any_distance(spark):
    rng = random.Random(1)
    ids = {rng.randrange(-(2**e), 2**e) for e in (3, 10, 17, 30, 45, 62) for _ in range(60)} | set(range(65_000, 66_000))
    rows = [("calls", i) for i in ids] * 2 + [("internet", 5)]
    found = numbering.missing_ids(spark.createDataFrame(rows, "table_name string, id bigint"))
    order = sorted(ids)
    expected = [("calls", a + 1, b - 1, b - a - 1) for a, b in zip(order, order[1:]) if b - a > 1]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_history_is_the_same_for_any_order_of_extracts(spark, scratch_dir):
    # A subscriber made up for the test: a plan that changes and changes back, and repeats.
    rows = [(1, 30, None, "A", "B", None, None, plan, f"2024-01-0{day} 00:00:00") for day, plan in enumerate("XXYXX", 1)]
    columns = "user_id bigint, age int, city string, first_name string, last_name string, reg_date date, churn_date date, tariff string, updated_at string"
    users = spark.createDataFrame(rows, columns).withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    whole = None
    for name, days in (("once", [[1, 2, 3, 4, 5]]), ("late", [[1, 2, 4, 5], [3], [3]]), ("back", [[5], [4, 3], [2], [1, 5]])):
        for i, part in enumerate(days):
            base = f"{scratch_dir}/{name}{i}"
            users.where(F.dayofmonth("updated_at").isin(part)).write.parquet(f"{base}/users.parquet")
            periods = loading.subscriber_history(spark, base, f"{scratch_dir}/{name}")
        found = [(r.tariff, r.valid_from.day, r.valid_to and r.valid_to.day) for r in periods.orderBy("valid_from").collect()]
        whole = whole or found
        assert found == whole == [("X", 1, 3), ("Y", 3, 4), ("X", 4, None)]


def test_first_deliveries_are_told_once_for_all_sums(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        items = charges.itemised_charges(load_tables(spark, data_dir("sf0.001")))
        plan = items._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    by_id = [line for line in plan if re.search(r"Exchange hashpartitioning\(service#\d+, id#", line)]
    assert len([line for line in by_id if "ReusedExchange" not in line]) == 1

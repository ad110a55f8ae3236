"""Laws of the generators, samplers and table declarations."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from tariffscope.operators import generate
from tariffscope.plans import generation, loading
from tariffscope.sources.catalog import create_billing_tables, load_tariff_catalog
from tariffscope.sources.tables import load_tables
from tests.conftest import data_dir

AS_OF = dt.date(2025, 1, 1)


def test_subscribers_follow_the_seed_rules(spark):
    rows = {r.user_id: r for r in generate.generate_subscribers(spark, 200).collect()}
    assert len(rows) == 200
    assert min(r.age for r in rows.values()) == 18 and max(r.age for r in rows.values()) == 60
    assert sum(r.tariff == "Black" for r in rows.values()) == 66
    assert sum(r.churn_date is not None for r in rows.values()) == 10
    assert rows[190].churn_date is None and rows[191].churn_date == dt.date(2023, 12, 31) - dt.timedelta(91)
    assert rows[3].city == "Москва" and rows[4].city == "СПб" and rows[5].city == "Казань"


def test_calls_are_reproducible_under_any_partitioning(spark):
    a = generate.generate_calls(spark, 3000, num_partitions=1).collect()
    b = generate.generate_calls(spark, 3000, num_partitions=7).collect()
    assert sorted(a) == sorted(b)
    durations = [float(r.duration) for r in a]
    assert min(durations) >= 0.5 and max(durations) <= 10.5
    assert abs(sum(durations) / len(durations) - 5.5) < 0.3
    assert {r.user_id for r in a} <= set(range(1, 141))


def _users(spark):
    return generate.generate_subscribers(spark, 2000).withColumn("updated_at", F.lit(AS_OF).cast("timestamp_ntz"))


def _band(age):
    return F.when(age < 25, 0.1).when(age <= 45, 0.3).otherwise(0.5)


def test_messages_pairs_days_and_age_bands(spark):
    users = _users(spark)
    messages = generate.generate_messages(users, AS_OF, 7, max_users=None, max_rows=None)
    rows = messages.collect()
    assert len({(r.user_id, r.message_date) for r in rows}) == len(rows)
    assert all(AS_OF - dt.timedelta(10) <= r.message_date <= AS_OF - dt.timedelta(1) for r in rows)
    # Each band keeps about its probability of all its subscribers' days.
    users_in = {r.p: r["count"] for r in users.groupBy(_band(F.col("age")).alias("p")).count().collect()}
    counts = messages.join(users.select("user_id", "age"), "user_id").groupBy(_band(F.col("age")).alias("p")).count()
    for r in counts.collect():
        n = users_in[r.p] * 10
        assert abs(r["count"] - n * r.p) <= 4 * math.sqrt(n * r.p * (1 - r.p))


def test_data_sessions_ten_a_day_with_the_mix(spark):
    rows = generate.generate_data_sessions(_users(spark), AS_OF, 3, max_users=None).collect()
    per_user = Counter(r.user_id for r in rows)
    assert set(per_user.values()) == {10}
    assert abs(len(per_user) - 1600) <= 4 * math.sqrt(2000 * 0.8 * 0.2)
    n = len(rows)
    zero = sum(float(r.mb_used) == 0 for r in rows)
    heavy = sum(8000 <= float(r.mb_used) <= 15000 for r in rows)
    assert abs(zero - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert abs(heavy - 0.135 * n) <= 4 * math.sqrt(n * 0.135 * 0.865)


def test_generated_usage_is_numbered_and_limited(spark, scratch_dir):
    _users(spark).write.parquet(os.path.join(scratch_dir, "users.parquet"))
    messages = generation.generate_messages(spark, scratch_dir, out_dir=os.path.join(scratch_dir, "m"))
    sessions = generation.generate_data_sessions(spark, scratch_dir, out_dir=os.path.join(scratch_dir, "s"))
    for rows, n in ((messages, 1000), (sessions, 3000)):
        assert sorted(r.id for r in rows.collect()) == list(range(1, n + 1))
    assert messages.select("user_id").distinct().count() <= 500
    assert sessions.select("user_id").distinct().count() == 300
    again = generate.generate_messages(_users(spark).repartition(9), AS_OF, 42)
    assert sorted(again.collect()) == sorted(messages.select("message_date", "user_id").collect())
    free = generation.generate_messages(spark, scratch_dir, max_users=None, max_rows=None, out_dir=os.path.join(scratch_dir, "f"))
    assert free.count() > 5000


def test_surrogate_ids_are_consecutive_whatever_the_partitioning(spark):
    base = load_tables(spark, data_dir("sf0.001")).messages
    for parts in (1, 5):
        out = generate.assign_surrogate_ids(base.repartition(parts), 100).collect()
        assert sorted(r.id for r in out) == list(range(100, 100 + base.count()))
        kept = Counter((r.message_date, r.user_id, r.loaded_at) for r in out)
        assert kept == Counter((r.message_date, r.user_id, r.loaded_at) for r in base.collect())
    assert generate.assign_surrogate_ids(base.limit(0)).count() == 0


def test_fixed_size_sample_is_exact_and_seeded(spark):
    users = load_tables(spark, data_dir("sf0.01")).users
    a = generation.generate.sample_subscribers_fixed_size(users, 40, 1).collect()
    b = generation.generate.sample_subscribers_fixed_size(users.repartition(3), 40, 1).collect()
    assert sorted(a) == sorted(b) and len({r.user_id for r in a}) == 40
    assert len(generation.generate.sample_subscribers_fixed_size(users, 10**6, 1).collect()) == \
        users.select("user_id").distinct().count()


def test_seed_demo_dataset_is_as_large_as_the_tables_and_replaces_its_own(spark, scratch_dir):
    given = load_tables(spark, data_dir("sf0.01"))
    n = given.users.select("user_id").distinct().count()
    runs = []
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in generation.seed_demo_dataset(spark, data_dir("sf0.01"), out_dir=scratch_dir).collect()}
        runs.append((counts, sorted(spark.read.parquet(os.path.join(scratch_dir, "messages.parquet")).collect())))
    assert runs[0] == runs[1]
    assert (counts["tariffs"], counts["users"], counts["calls"]) == (2, n, given.calls.count())
    written = spark.read.parquet(os.path.join(scratch_dir, "users.parquet"))
    p = [r.p for r in written.select(_band(F.col("age")).alias("p")).collect()]
    assert abs(counts["messages"] - 10 * sum(p)) <= 5 * math.sqrt(10 * sum(x * (1 - x) for x in p))
    assert counts["internet"] % 10 == 0 and abs(counts["internet"] / 10 - 0.8 * n) <= 5 * math.sqrt(n * 0.16)


def test_price_list_keeps_the_plans_it_holds(spark, scratch_dir):
    held = load_tables(spark, data_dir("sf0.001")).tariffs
    old = held.limit(1).withColumn("tariff_name", F.lit("Black")).unionByName(held.limit(1).withColumn("tariff_name", F.lit("ONLINE")))
    held.unionByName(old).write.parquet(os.path.join(scratch_dir, "tariffs.parquet"))
    load_tariff_catalog(spark, scratch_dir)
    rows = {r.tariff_name: r for r in load_tariff_catalog(spark, scratch_dir).collect()}
    assert set(rows) == {r.tariff_name for r in held.collect()} | {"Black", "ONLINE", "Online"}
    assert all(rows[r.tariff_name] == r for r in held.collect())
    assert str(rows["Black"].rub_per_minute) == "0.50" and rows["Black"].mb_per_month_included == 51200
    assert len(loading.load_tariff_catalog(spark, data_dir("sf0.001"), os.path.join(scratch_dir, "out")).collect()) == held.count() + 2


def test_declaring_tables_recreates_users_and_keeps_the_rest(spark, scratch_dir):
    declared = create_billing_tables(spark, scratch_dir).collect()
    assert len(declared) == 31
    assert {(r.table_name, r.column_name) for r in declared if r.is_key} == {
        ("tariffs", "tariff_name"), ("users", "user_id"), ("calls", "id"), ("internet", "id"), ("messages", "id")
    }
    assert {r.data_type for r in declared if r.column_name == "duration"} == {"decimal(12,2)"}
    load_tariff_catalog(spark, scratch_dir)
    create_billing_tables(spark, scratch_dir)
    tables = load_tables(spark, scratch_dir)
    assert tables.tariffs.count() == 2 and tables.users.count() == 0

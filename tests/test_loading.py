"""Loads: one row per id, earliest delivery, idempotent, resumable, order-free."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from tariffscope.plans import loading
from tariffscope.sources import ingest
from tariffscope.sources.storage import staging_path
from tariffscope.sources.tables import load_tables, table_path
from tests.compare import assert_same
from tests.conftest import data_dir, duck_over

FIRST = "SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1"


def test_calls_load_once_per_id_and_rerun_changes_nothing(spark, scratch_dir):
    base = data_dir("odd")
    first = loading.ingest_calls(spark, base, scratch_dir)
    assert_same(first, duck_over(base), FIRST.format(t="calls"))
    again = loading.ingest_calls(spark, base, scratch_dir)
    assert again.count() == first.count()


def test_messages_load_in_arrival_batches_equals_one_load(spark, scratch_dir):
    base = data_dir("odd")
    feed = load_tables(spark, base).messages
    cut = feed.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    target = os.path.join(scratch_dir, "messages")
    ingest.append_new_ids(feed.filter(F.col("loaded_at") < cut), target, "messages")
    # A stop after part of the second batch's ids were committed, then a full rerun.
    late = feed.filter(F.col("loaded_at") >= cut)
    ingest.append_new_ids(late.filter(F.col("id") % 3 == 0), target, "messages")
    out = ingest.append_new_ids(late, target, "messages")
    assert_same(out, duck_over(base), FIRST.format(t="messages"))


def test_session_reload_quarantines_unknown_users(spark, scratch_dir):
    base = data_dir("odd")
    out = loading.ingest_data_sessions(spark, base, scratch_dir)
    con = duck_over(base)
    assert_same(out, con, f"SELECT * FROM ({FIRST.format(t='internet')}) "
                          "WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM users)")
    quarantine = spark.read.parquet(table_path(scratch_dir, "quarantine"))
    distinct_ids = con.execute("SELECT count(DISTINCT id) FROM internet").fetchone()[0]
    loaded = out.count()
    assert loaded + quarantine.count() == distinct_ids
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"unknown_user"}
    again = loading.ingest_data_sessions(spark, base, scratch_dir)
    assert again.count() == loaded


def test_upsert_keeps_latest_version_in_any_order(spark, scratch_dir):
    base = data_dir("odd")
    users = load_tables(spark, base).users
    target = os.path.join(scratch_dir, "users")
    cut = users.select(F.percentile_approx("updated_at", 0.5)).first()[0]
    ingest.upsert_subscribers(users.filter(F.col("updated_at") >= cut), target)
    ingest.upsert_subscribers(users.filter(F.col("updated_at") < cut), target)
    out = ingest.upsert_subscribers(users.filter(F.col("updated_at") < cut), target)
    sql = "SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1"
    assert_same(out, duck_over(base), sql)
    assert isinstance(duckdb.__version__, str)


def test_batches_load_in_any_order(spark, scratch_dir):
    base = data_dir("odd")
    feed = load_tables(spark, base).calls
    cut = feed.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    target = os.path.join(scratch_dir, "calls")
    ingest.append_new_ids(feed.filter(F.col("loaded_at") >= cut), target, "calls")
    out = ingest.append_new_ids(feed.filter(F.col("loaded_at") < cut), target, "calls")
    assert_same(out, duck_over(base), FIRST.format(t="calls"))


def test_a_stopped_replacement_is_finished_by_the_next_run(spark, scratch_dir):
    users = load_tables(spark, data_dir("odd")).users
    target = os.path.join(scratch_dir, "users")
    merged = ingest.upsert_subscribers(users, target).collect()
    # The state after a stop during the second write: a complete copy, and a table without its rows.
    spark.createDataFrame(merged, users.schema).write.parquet(staging_path(target))
    users.limit(0).write.mode("overwrite").parquet(target)
    assert ingest.upsert_subscribers(users.limit(0), target).count() == len(merged)


def test_rows_appended_after_a_stopped_replacement_stay(spark, scratch_dir):
    calls = load_tables(spark, data_dir("odd")).calls
    ids = [r.id for r in calls.select("id").distinct().orderBy("id").limit(4).collect()]
    target = os.path.join(scratch_dir, "calls")
    first = calls.filter(F.col("id") == ids[0])
    # A stop during the second write of a replacement: the complete copy is left beside an empty table.
    first.write.parquet(staging_path(target))
    first.limit(0).write.parquet(target)
    for i in ids[1:]:
        out = ingest.append_new_ids(calls.filter(F.col("id") == i), target, "calls")
    assert sorted(r.id for r in out.collect()) == ids

"""Streaming jobs: the final result equals the batch query, whatever the batch
sizes and wherever the stream is stopped and restarted."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random
import shutil
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tariffscope.plans import streams
from tariffscope.sources.scratch import Scratch
from tariffscope.sources.tables import earliest_rows
from tariffscope.streaming import care, jobs
from tariffscope.streaming import deliveries as d
from tests.compare import assert_same
from tests.conftest import TABLES, data_dir, duck_over

FEEDS = ("calls", "internet", "messages", "contacts")


def split_feed(src: str, dst: str, parts: int, start_time: int) -> list[str]:
    """Write a feed's rows in loaded_at order as ``parts`` files with rising
    modification times (the order a file stream picks them up); return them."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("loaded_at", "ascending"), (table.column_names[0], "ascending")]))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (start_time + i, start_time + i))
        files.append(path)
    return files


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    """The odd tables with each feed split into four ordered files, kept aside."""
    src = data_dir("odd")
    root = tmp_path_factory.mktemp("feeds")
    (root / "all").mkdir()
    pending = {}
    for t in TABLES:
        if t in FEEDS:
            folder = root / "all" / f"{t}.parquet"
            folder.mkdir(parents=True)
            pending[t] = split_feed(os.path.join(src, f"{t}.parquet"), str(folder), 4, 1_700_000_000)
        else:
            shutil.copy(os.path.join(src, f"{t}.parquet"), root / "all" / f"{t}.parquet")
    return str(root / "all"), pending


CASES = [
    ("stream_ingest_messages", streams.stream_ingest_messages, jobs.STREAM_INGEST_MESSAGES_SQL),
    ("stream_monthly_usage", streams.stream_monthly_usage, jobs.STREAM_MONTHLY_USAGE_SQL),
    ("stream_late_arrivals", streams.stream_late_arrivals, jobs.STREAM_LATE_ARRIVALS_SQL),
    ("stream_overage_alerts", streams.stream_overage_alerts, jobs.STREAM_OVERAGE_ALERTS_SQL),
    ("stream_support_cases", streams.stream_support_cases, care.SUPPORT_CASES_SQL),
    ("stream_silence_alerts", streams.stream_silence_alerts, care.SILENCE_ALERTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_single_run_matches_batch(spark, scratch_dir, name, job, sql):
    base = data_dir("odd")
    assert_same(job(spark, base, os.path.join(scratch_dir, name)), duck_over(base), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_restart_and_small_batches_match_batch(spark, scratch_dir, staged, name, job, sql):
    all_dir, pending = staged
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    for t in TABLES:
        if t not in FEEDS:
            shutil.copy(os.path.join(all_dir, f"{t}.parquet"), os.path.join(live, f"{t}.parquet"))
        else:
            os.makedirs(os.path.join(live, f"{t}.parquet"))
    state = os.path.join(scratch_dir, "state")

    def deliver(files_of):
        for t, files in pending.items():
            for f in files_of(files):
                dst = os.path.join(live, f"{t}.parquet", os.path.basename(f))
                shutil.copy2(f, dst)

    # First half of every feed arrives, the job runs and stops ...
    deliver(lambda files: files[: len(files) // 2])
    first = job(spark, live, state)
    first.count()
    # ... the rest arrives, and the job resumes from its saved progress.
    deliver(lambda files: files[len(files) // 2:])
    assert_same(job(spark, live, state), duck_over(all_dir), sql)


def test_late_redelivery_is_not_written_twice(spark, scratch_dir):
    base = data_dir("sf0.001")
    live = os.path.join(scratch_dir, "messages.parquet")
    os.makedirs(live)
    src = os.path.join(base, "messages.parquet")
    table = pq.read_table(src)
    pq.write_table(table, os.path.join(live, "part-0.parquet"))
    state = os.path.join(scratch_dir, "state")
    once = streams.stream_ingest_messages(spark, scratch_dir, state).count()
    # Every message is delivered again, long after the first delivery.
    late = table.set_column(
        table.schema.get_field_index("loaded_at"),
        "loaded_at",
        pc.add(table.column("loaded_at"), pa.scalar(dt.timedelta(days=60), pa.duration("us"))),
    )
    redelivered = os.path.join(live, "part-1.parquet")
    pq.write_table(late, redelivered)
    os.utime(redelivered, (os.path.getmtime(redelivered) + 10,) * 2)
    again = streams.stream_ingest_messages(spark, scratch_dir, state)
    assert again.count() == once
    assert again.select("id").distinct().count() == once


def brute_force_crossings(rows, prior, allowance):
    """First (loaded_at, id) per key where running usage exceeds the allowance."""
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r["loaded_at"], r["id"])):
        by_key.setdefault((r["user_id"], r["dt_month"], r["service"]), []).append(r)
    for key, rs in by_key.items():
        p_amount, p_n = prior.get(key, (None, 0))
        total, seen, n = (p_amount or Decimal(0)), p_amount is not None, p_n
        for r in rs:
            n += 1
            amount = 1 if key[2] == "messages" else (r["minutes"] if key[2] == "calls" else r["mb"])
            if amount is not None:
                total += Decimal(amount)
                seen = True
            if key[2] == "messages":
                usage = Decimal(n)
            elif not seen:
                continue
            else:
                usage = Decimal(math.ceil(total)) if key[2] == "calls" else total
            if usage > allowance:
                out[key] = (r["id"], usage)
                break
    return out


def test_crossings_of_a_hot_key_match_brute_force(spark):
    # Made-up records: one subscriber holds most rows, with negative
    # corrections, missing amounts and arrivals sharing a timestamp.
    rng = random.Random(7)
    month = dt.date(2024, 5, 1)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(4000):
        user = 1 if i % 5 else rng.randint(2, 40)
        service = ("calls", "internet", "messages")[i % 3]
        value = None if rng.random() < 0.05 else Decimal(rng.randint(-300, 900)) / 100
        rows.append({
            "service": service, "id": i, "user_id": user, "usage_date": month, "dt_month": month,
            "minutes": value if service == "calls" else None,
            "mb": value * 40 if service == "internet" and value is not None else None,
            "loaded_at": start + dt.timedelta(seconds=rng.randint(0, 3000)),
        })
    schema = ("service string, id bigint, user_id bigint, usage_date date, dt_month date, "
              "minutes decimal(12,2), mb decimal(12,2), loaded_at timestamp")
    fresh = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    allowance = 250
    allowances = spark.createDataFrame(
        [(u, "plan", s, allowance) for u in range(1, 41) for s in ("calls", "internet", "messages")],
        "user_id bigint, tariff string, service string, allowance int",
    )
    prior_rows = [(1, month, "calls", Decimal("120.50"), 3), (2, month, "messages", None, 240)]
    prior = spark.createDataFrame(prior_rows, "user_id bigint, dt_month date, service string, "
                                              "_amount decimal(38,2), _n bigint")
    got = {
        (r.user_id, r.dt_month, r.service): (r.crossing_id, r.usage_at_crossing)
        for r in jobs.crossing_alerts(fresh, prior, None, allowances).collect()
    }
    expected = brute_force_crossings(rows, {(u, m, s): (a, n) for u, m, s, a, n in prior_rows}, allowance)
    assert got == expected
    assert any(k[0] == 1 for k in got)


def test_only_records_of_keys_that_can_cross_are_kept(spark):
    # Made-up records: one subscriber exceeds the allowance of two messages, the others cannot.
    month, at = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2)
    sent = [(1, 10), (1, 11), (1, 12), (2, 20), (2, 21), (3, 30), (None, 40)]
    rows = [("messages", i, user, month, month, None, None, at) for user, i in sent]
    rows.append(("messages", 13, 1, None, None, None, None, at))
    fresh = spark.createDataFrame(rows, "service string, id bigint, user_id bigint, usage_date date, dt_month date, "
                                        "minutes decimal(12,2), mb decimal(12,2), loaded_at timestamp")
    allowances = spark.createDataFrame(
        [(1, "plan", "messages", 2), (2, "plan", "messages", 2)], "user_id bigint, tariff string, service string, allowance int"
    )
    scratch = Scratch(spark, "alerts-test")
    alerts = jobs.crossing_alerts(fresh, None, None, allowances, scratch=scratch)
    assert [(r.user_id, r.crossing_id, r.usage_at_crossing) for r in alerts.collect()] == [(1, 12, Decimal(3))]
    assert sorted(r.id for r in spark.read.parquet(f"{scratch.root}/open_records").collect()) == [10, 11, 12]


def test_silence_is_reported_once_however_the_feeds_arrive(spark, scratch_dir, staged):
    """One feed may run ahead of the others: what was reported stays, and nothing is reported twice."""
    all_dir, pending = staged
    live, state = os.path.join(scratch_dir, "live"), os.path.join(scratch_dir, "state")
    for t in care.SERVICES:
        os.makedirs(os.path.join(live, f"{t}.parquet"))
    reported = []
    for arrived in ({"calls": 4}, {"internet": 2, "messages": 1}, {"messages": 2}, {"internet": 2, "messages": 1}):
        for t, files in arrived.items():
            folder = os.path.join(live, f"{t}.parquet")
            for f in pending[t][len(os.listdir(folder)):][:files]:
                shutil.copy2(f, folder)
        result = streams.stream_silence_alerts(spark, live, state, max_files=1)
        if os.path.isdir(os.path.join(state, "alerts")):
            rows = [tuple(r) for r in spark.read.parquet(os.path.join(state, "alerts")).drop("batch_id").collect()]
            assert len(set(rows)) == len(rows) and set(reported) <= set(rows)
            reported = rows
    assert_same(result, duck_over(all_dir), care.SILENCE_ALERTS_SQL)
    assert len(reported) > 0.9 * result.count() > 0


def test_first_deliveries_pass_the_shuffle_once_and_uncombined(spark):
    rows = [(1, 7, 2), (1, 8, 1), (2, 9, 5), (2, 9, 5)]
    first = earliest_rows(spark.createDataFrame(rows, "id bigint, user_id bigint, loaded_at int"), ["id"])
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange") == 1
    assert sorted(map(tuple, first.collect())) == [(1, 8, 1), (2, 9, 5)]


def test_days_without_usage_are_found_with_one_shuffle(spark):
    day = dt.date(2024, 5, 1)
    rows = [(1, day, dt.datetime(2024, 5, 1)), (1, day, dt.datetime(2024, 5, 2)), (2, day, dt.datetime(2024, 6, 1))]
    days = spark.createDataFrame(rows, "user_id bigint, usage_date date, arrived timestamp_ntz")
    alerts = care.silences(days, 30, None, dt.datetime(2024, 7, 1))
    assert alerts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r) for r in alerts.collect()] == [(1, day, dt.datetime(2024, 5, 31))]


def message_feed(spark, base: str, ids: range) -> None:
    """Messages made up for the test, delivered as one more file."""
    rows = spark.range(ids.start, ids.stop, 1, 1).selectExpr(
        "id", "DATE'2024-05-01' AS message_date", "id % 7 AS user_id", "TIMESTAMP_NTZ'2024-05-02 00:00:00' AS loaded_at"
    )
    rows.write.mode("append").parquet(os.path.join(base, "messages.parquet"))


def test_a_batch_is_not_cached(spark, scratch_dir, monkeypatch):
    message_feed(spark, scratch_dir, range(100))
    levels, new_records = [], d.new_records
    monkeypatch.setattr(d, "new_records", lambda batch, *a: levels.append(batch.storageLevel) or new_records(batch, *a))
    feeds = {"messages": os.path.join(scratch_dir, "messages.parquet")}
    usage = jobs.stream_monthly_usage(spark, feeds, os.path.join(scratch_dir, "state"))
    assert usage.count() == 7
    assert levels and not any(level.useMemory or level.useDisk for level in levels)


def test_the_ids_of_a_batch_are_bounded_without_a_shuffle(spark, scratch_dir, monkeypatch):
    plans, id_ranges = [], d.id_ranges
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(d, "id_ranges", lambda records: plans.append(plan_of(records)) or id_ranges(records))
    feeds = {"messages": os.path.join(scratch_dir, "messages.parquet")}
    for ids in (range(100), range(50, 150)):
        message_feed(spark, scratch_dir, ids)
        late = jobs.stream_late_arrivals(spark, feeds, os.path.join(scratch_dir, "state"), close_days=-30)
    assert [r.late_records for r in late.collect()] == [150]
    assert plans and not any("Exchange" in plan for plan in plans)


def test_recorded_ids_are_stored_as_differences(spark, scratch_dir):
    message_feed(spark, scratch_dir, range(10**12, 10**12 + 50_000))
    state = os.path.join(scratch_dir, "state")
    assert streams.stream_ingest_messages(spark, scratch_dir, state).count() == 50_000
    files = glob.glob(os.path.join(state, "records", "*", "*.parquet"))
    groups = [f.row_group(i) for f in map(pq.read_metadata, files) for i in range(f.num_row_groups)]
    columns = [g.column(i) for g in groups for i in range(g.num_columns)]
    assert sum(c.total_compressed_size for c in columns if c.path_in_schema == "id") < 3 * 50_000

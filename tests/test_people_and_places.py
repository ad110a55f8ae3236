"""Persons behind subscriptions, shifts of local traffic and distinct counts over any span, against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffscope.functions.text import clean_name
from tariffscope.operators import people, shifts, sketches
from tariffscope.plans import insights
from tariffscope.sources.schemas import USERS
from tariffscope.sources.scratch import Scratch
from tests.conftest import data_dir, duck_over


def one_edit(a: str, b: str) -> bool:
    """Whether at most one character is replaced, added or missing."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def persons(rows: list[tuple]) -> list[tuple]:
    """``(user id, person, subscriptions)`` by comparing all pairs of ``(user id, age, first, last)``."""
    rows = [(u, a, clean_name(f), clean_name(l)) for u, a, f, l in rows]
    rows = [r for r in rows if r[1] is not None and r[2] and r[3]]
    person = {r[0]: r[0] for r in rows}
    for (u, a, f, l), (v, b, g, m) in itertools.combinations(rows, 2):
        if abs(a - b) <= 1 and ((f == g and one_edit(l, m)) or (l == m and one_edit(f, g))):
            low, high = sorted((person[u], person[v]))
            person = {k: low if p == high else p for k, p in person.items()}
    sizes = {p: list(person.values()).count(p) for p in person.values()}
    return sorted((u, p, sizes[p]) for u, p in person.items() if sizes[p] > 1)


def test_subscriptions_of_one_person(spark):
    rng = random.Random(3)
    # Short names made up for the test, so that many are one edit apart.
    name = lambda: "".join(rng.choice("abй") for _ in range(rng.randint(1, 4)))
    rows = [(u, rng.randint(20, 60), name(), name()) for u in range(1, 401)]
    rows += [(500, 30, None, "ab"), (501, 30, "  ", "ab"), (502, None, "a", "b"), (503, 90, "Anna  Mai ", "STRAßE"), (504, 91, "anna mai", "strasse")]
    rows += [(600 + i, 70, "same", "name") for i in range(50)]
    day = dt.datetime(2024, 1, 1)
    users = spark.createDataFrame([(u, a, None, f, l, None, None, None, day) for u, a, f, l in rows], USERS)
    older = users.limit(50).withColumn("first_name", F.lit("same")).withColumn("updated_at", F.lit("2023-01-01").cast("timestamp_ntz"))
    found = people.same_person_subscriptions(users.union(older).union(users), Scratch(spark, "test"))
    assert sorted(tuple(r) for r in found.collect()) == persons(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subscriptions_of_one_person_on_tables(spark, folder):
    current = duck_over(data_dir(folder)).execute(
        "SELECT user_id, arg_max(struct_pack(age, first_name, last_name), updated_at) FROM users GROUP BY 1"
    ).fetchall()
    found = insights.same_person_subscriptions(spark, data_dir(folder))
    assert sorted(tuple(r) for r in found.collect()) == persons([(u, *r.values()) for u, r in current])


def test_no_cut_of_a_series_costs_less():
    rng = np.random.default_rng(5)
    for trial in range(40):
        series = rng.normal(size=11) * 0.1 + np.repeat([0, rng.normal() * 2, rng.normal() * 2], [3, 4, 4])
        price = 3 * np.log(11) * np.mean(np.diff(series) ** 2) / 2
        cost = lambda cuts: sum(((p - p.mean()) ** 2).sum() for p in np.split(series, cuts)) + price * len(cuts)
        every = [list(c) for k in range(11) for c in itertools.combinations(range(1, 11), k)]
        assert cost(shifts.level_starts(series)) == pytest.approx(min(map(cost, every)))
    assert shifts.level_starts(np.full(30, 0.1)) == [] and shifts.level_starts(np.array([1.0])) == []


def test_shifts_are_found_in_any_spelling(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    level = lambda day, city: 0.2 if (day >= 50) == (city == "a") else 0.6
    rows = [("calls", c, first + dt.timedelta(d), level(d, c) + 0.01 * (d % 3)) for d in range(91) for c in "ab"]
    rows += [("calls", "steady", first + dt.timedelta(d), 0.5) for d in range(91)]
    found = shifts.traffic_shifts(spark.createDataFrame(rows, "service string, city string, day date, share double"), first, last)
    expected = first + dt.timedelta(50)
    assert sorted((r.city, r.shift_date, round(r.share_before, 1)) for r in found.collect()) == [("a", expected, 0.6), ("b", expected, 0.2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shares_of_a_day_add_up(spark, folder):
    from tariffscope.sources.tables import load_tables

    shares = shifts.daily_city_shares(load_tables(spark, data_dir(folder)), dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    sums = shares.groupBy("service", "day").agg(F.sum("share").alias("all")).collect()
    assert sums and all(abs(r["all"] - 1) < 1e-9 for r in sums)
    assert insights.local_traffic_shifts(spark, data_dir(folder)).where("share_before = share_after").count() == 0


def test_active_subscribers_of_any_span(spark, scratch_dir):
    base = data_dir("sf0.01")
    con = duck_over(base)
    con.execute("""CREATE TABLE used AS SELECT DISTINCT * FROM (SELECT user_id, call_date AS day FROM calls
        UNION ALL SELECT user_id, session_date FROM internet UNION ALL SELECT user_id, message_date FROM messages)
        WHERE user_id IS NOT NULL AND day IS NOT NULL""")
    exact = lambda a, b: con.execute("SELECT count(DISTINCT user_id) FROM used WHERE day BETWEEN ? AND ?", [a, b]).fetchone()[0]
    close = lambda found, true: abs(found - true) <= (5 if true < 100 else 0.05 * true)
    rows = insights.active_subscribers_any_period(spark, base, out_dir=scratch_dir).collect()
    assert len(rows) == 366
    for r in rows:
        assert close(r.active_7d_est, exact(r.day - dt.timedelta(6), r.day))
        assert close(r.active_30d_est, exact(r.day - dt.timedelta(29), r.day))
    spans = [(dt.date(2024, 2, 10), dt.date(2024, 11, 3)), (dt.date(2031, 1, 1), dt.date(2031, 1, 5))]
    asked = spark.createDataFrame(spans, "first_day date, last_day date")
    for r in sketches.active_in_spans(spark.read.parquet(f"{scratch_dir}/sketches.parquet"), asked).collect():
        assert close(r.active_est, exact(r.first_day, r.last_day))


def test_similar_names_are_found_without_a_join(spark):
    nodes = spark.createDataFrame([(1, 30, "anna", "berg"), (2, 31, "ana", "berg")], "node bigint, age int, first_name string, last_name string")
    links = people.similar_identities(nodes)
    assert "Join" not in links._jdf.queryExecution().executedPlan().toString()
    assert {frozenset(r) for r in links.collect()} == {frozenset({1, 2})}

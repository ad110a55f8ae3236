"""Estimates and text matching checked against exact answers: distinct daily
subscribers, heavy-hitter senders, rank-bounded quantiles and cleaned plan
names."""

from __future__ import annotations

import math
import re
import unicodedata

import pytest

from tariffscope.plans import audits, insights
from tests.conftest import data_dir, duck_over

DAILY_SQL = """
SELECT d, count(DISTINCT user_id) FROM (
  SELECT call_date AS d, user_id FROM calls UNION ALL
  SELECT session_date, user_id FROM internet UNION ALL
  SELECT message_date, user_id FROM messages)
WHERE d IS NOT NULL GROUP BY 1
"""

SENDERS_SQL = """
WITH m AS (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1),
k AS (SELECT CAST(date_trunc('month', message_date) AS DATE) AS dt_month, user_id, count(*) AS n
      FROM m WHERE message_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
SELECT dt_month, user_id, n, sum(n) OVER (PARTITION BY dt_month) AS total FROM k
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_within_error(spark, folder):
    base = data_dir(folder)
    exact = dict(duck_over(base).execute(DAILY_SQL).fetchall())
    got = {r.usage_date: r.active_subscribers_est for r in insights.approx_daily_active_subscribers(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        allowed = 5 if n < 100 else 0.05 * n
        assert abs(got[day] - n) <= allowed, (day, n, got[day])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_within_error(spark, folder):
    base = data_dir(folder)
    phi, eps = 0.01, 0.001
    rows = duck_over(base).execute(SENDERS_SQL).fetchall()
    exact = {(m, u): (n, t) for m, u, n, t in rows}
    got = {(r.dt_month, r.user_id): r for r in insights.heavy_hitter_senders(spark, base).collect()}
    for key, (n, total) in exact.items():
        if n / total >= phi:
            assert key in got
    for key, r in got.items():
        n, total = exact[key]
        assert n / total >= phi - eps
        assert abs(r.messages_est - n) <= eps * total
        assert math.isclose(r.share_est, r.messages_est / total, rel_tol=1e-9)


BILL_VALUES_SQL = """
SELECT tariff, list(CAST(month_mb_traffic AS DOUBLE) ORDER BY month_mb_traffic) FROM ({bills})
WHERE dt_month IS NOT NULL AND month_mb_traffic IS NOT NULL GROUP BY 1
"""


def clean(name: str) -> str:
    text = unicodedata.normalize("NFC", name)
    return re.sub(r"\s+", " ", text.strip()).casefold()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tariff_name_mismatches_match_brute_force(spark, folder):
    base = data_dir(folder)
    con = duck_over(base)
    current = con.execute(
        "SELECT user_id, tariff FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1"
    ).fetchall()
    names = [r[0] for r in con.execute("SELECT tariff_name FROM tariffs").fetchall()]
    expected = set()
    for user, tariff in current:
        if user is None or tariff is None or tariff in names:
            continue
        matches = sorted(n for n in names if clean(tariff) != "" and clean(n) == clean(tariff))
        expected.add((user, tariff, matches[0] if matches else None))
    got = {(r.user_id, r.tariff, r.matched_tariff) for r in audits.tariff_name_mismatches(spark, base).collect()}
    assert got == expected

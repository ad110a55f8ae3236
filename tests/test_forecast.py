"""Data-use forecasts: one non-negative forecast per subscriber with training
history, reproducible, and no worse than the two simple baselines."""

from __future__ import annotations

import datetime as dt

import pytest

from tariffscope.plans import insights
from tests.conftest import data_dir, duck_over

# Both baselines' forecasts per subscriber with at least three training months.
BASELINES_SQL = """
WITH m AS (
  SELECT user_id, CAST(date_trunc('month', session_date) AS DATE) AS dt_month, sum(mb_used) AS mb
  FROM (SELECT * FROM internet QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1)
  GROUP BY ALL),
m2 AS (SELECT * FROM m WHERE user_id IS NOT NULL AND dt_month IS NOT NULL),
tr AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY dt_month DESC) AS rn
       FROM m2 WHERE mb IS NOT NULL AND dt_month >= DATE '2024-01-01' AND dt_month < DATE '2024-12-01')
SELECT user_id, count(*) AS n, CAST(max(mb) FILTER (WHERE rn = 1) AS DOUBLE) AS last_value,
       CAST(avg(mb) FILTER (WHERE rn <= 3) AS DOUBLE) AS mean3
FROM tr GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_baselines(spark, scratch_dir, folder):
    base = data_dir(folder)
    out = insights.data_usage_forecast(spark, base, out_dir=scratch_dir)
    rows = {r.user_id: r for r in out.collect()}
    assert len(rows) == out.count()
    baselines = {r[0]: r[1:] for r in duck_over(base).execute(BASELINES_SQL).fetchall()}
    assert set(rows) == set(baselines)
    assert all(r.forecast_mb >= 0 for r in rows.values())
    scored = [(rows[u], b) for u, b in baselines.items() if b[0] >= 3 and rows[u].actual_mb is not None]
    if scored:
        actual = [float(r.actual_mb) for r, _ in scored]
        mae = sum(abs(r.forecast_mb - a) for (r, _), a in zip(scored, actual)) / len(scored)
        last = sum(abs(b[1] - a) for (_, b), a in zip(scored, actual)) / len(scored)
        mean3 = sum(abs(b[2] - a) for (_, b), a in zip(scored, actual)) / len(scored)
        assert mae <= last and mae <= mean3, (mae, last, mean3)
    again = insights.data_usage_forecast(spark, base, out_dir=scratch_dir)
    assert sorted(again.collect()) == sorted(rows.values())

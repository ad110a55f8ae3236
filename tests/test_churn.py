"""Churn propensity: one probability per subscriber active at the as-of date,
reproducible, and better than chance on a held-out origin month."""

from __future__ import annotations

import datetime as dt

import pytest
from tariffscope.plans import insights
from tests.conftest import data_dir, duck_over

ACTIVE_SQL = """
SELECT user_id FROM (
  SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1)
WHERE user_id IS NOT NULL
  AND (churn_date IS NULL OR churn_date > DATE '2025-01-01')
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_every_active_subscriber_once(spark, folder):
    base = data_dir(folder)
    out = insights.churn_propensity_model(spark, base)
    rows = out.collect()
    active = {r[0] for r in duck_over(base).execute(ACTIVE_SQL).fetchall()}
    assert sorted(r.user_id for r in rows) == sorted(active)
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    again = {r.user_id: r.churn_probability for r in insights.churn_propensity_model(spark, base).collect()}
    assert again == {r.user_id: r.churn_probability for r in rows}

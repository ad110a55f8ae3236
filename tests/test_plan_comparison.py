"""Comparing bills across plans and with the means of their plans."""

from __future__ import annotations

import pytest
from tariffscope.plans import analysis
from tests.conftest import data_dir


@pytest.mark.parametrize("report", [
    analysis.bill_vs_tariff_average, analysis.calls_vs_month_average, analysis.data_vs_month_average, analysis.messages_vs_month_average,
])
def test_rows_stay_in_place_beside_their_means(spark, scratch_dir, report):
    rows = report(spark, data_dir("sf0.001"), out_dir=scratch_dir)
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()

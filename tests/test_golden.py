"""A small hand-worked case: boundaries, nulls, orphans, month gaps and a
rounding tie, with bills and reports worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from tariffscope.plans import analysis
from tariffscope.sources.schemas import SCHEMAS

D = dt.date
LOADED = dt.datetime(2024, 6, 1)


def _users():
    # Made-up subscribers: plans, churn dates and one missing last name.
    plans = {1: ("Online", None), 2: ("Online", None), 3: ("Black", None), 4: ("Online", D(2023, 9, 30)),
             5: ("Black", None), 6: ("Legacy", None), 7: (None, D(2023, 10, 31))}
    return [
        (u, 30, "Казань", f"User_{u}", None if u == 7 else f"Test_{u}", D(2021, 1, 1), churn, plan, LOADED)
        for u, (plan, churn) in plans.items()
    ]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    dec = Decimal
    rows = {
        "tariffs": [("Online", 50, 61440, 100, 750, dec("100"), dec("3"), dec("1")),
                    ("Black", 1000, 51200, 1200, 1000, dec("50"), dec("1"), dec("0.5"))],
        "users": _users(),
        "calls": [(1, D(2024, 1, 5), dec("60.20"), 1), (2, D(2024, 1, 31), dec("40.20"), 1),
                  (3, D(2024, 1, 10), dec("100.00"), 2), (4, D(2024, 1, 15), dec("1202.50"), 3),
                  (5, D(2024, 1, 20), dec("150.00"), 4), (6, D(2024, 1, 7), dec("10.00"), 6),
                  (7, D(2024, 1, 8), dec("5.01"), 99), (8, None, dec("500.00"), 2)],
        "internet": [(1, D(2024, 1, 3), dec("61445.12"), 1), (2, D(2024, 2, 29), dec("1000.00"), 1),
                     (3, D(2024, 4, 1), dec("62464.00"), 1), (4, D(2024, 1, 9), dec("53248.00"), 3),
                     (5, D(2024, 2, 1), dec("0.00"), 2)],
        "messages": [(i, D(2024, 1, 2), 1 if i <= 52 else 3) for i in range(1, 1054)] + [(1054, D(2024, 3, 15), 2)],
    }
    for name, data in rows.items():
        if name in ("calls", "internet", "messages"):
            data = [r + (LOADED,) for r in data]
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


EXPECTED_BILLS = {
    (1, D(2024, 1, 1)): (101, "61445.12", 52, 1, "0.01", 2, "758.00"),
    (1, D(2024, 2, 1)): (None, "1000.00", None, 0, "0", 0, "750.00"),
    (1, D(2024, 4, 1)): (None, "62464.00", None, 0, "1.00", 0, "850.00"),
    (2, D(2024, 1, 1)): (100, None, None, 0, "0", 0, "750.00"),
    (2, D(2024, 2, 1)): (None, "0.00", None, 0, "0", 0, "750.00"),
    (2, D(2024, 3, 1)): (None, None, 1, 0, "0", 0, "750.00"),
    (2, None): (None, None, None, 0, "0", 0, "750.00"),
    (3, D(2024, 1, 1)): (1203, "53248.00", 1001, 3, "2.00", 1, "1102.50"),
    (4, D(2024, 1, 1)): (150, None, None, 50, "0", 0, "800.00"),
}


def test_reports(spark, golden):
    assert [tuple(r) for r in analysis.call_duration_range(spark, golden).collect()] == [
        (Decimal("5.01"), Decimal("1202.50"))
    ]
    ratio = analysis.active_subscriber_ratio(spark, golden).first()[0]
    assert abs(ratio - 5 / 7) < 1e-6
    summary = {r.tariff: tuple(r)[1:] for r in analysis.tariff_overspend_summary(spark, golden).collect()}
    assert summary == {"Online": (1, Decimal("804.00"), Decimal("54.00")),
                       "Black": (1, Decimal("1102.50"), Decimal("102.50"))}
    missing = {r.user_id for r in analysis.subscribers_missing_fields(spark, golden).collect()}
    assert missing == {1, 2, 3, 5, 6, 7}
    tenths = {(r.user_id, r.dt_month): r.month_duration for r in analysis.monthly_call_tenths(spark, golden).collect()}
    assert tenths[(3, D(2024, 1, 1))] == 12025 and tenths[(2, None)] == 5000

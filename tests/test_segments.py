"""Usage segments: the features match a brute-force computation and the
grouping is a stable, non-empty, correctly numbered k-means partition."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tariffscope.operators import segments
from tariffscope.plans import insights
from tests.conftest import data_dir, duck_over

FEATURES_SQL = """
WITH mu AS (
  SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS dt_month,
         sum(minutes) AS mins, sum(mb) AS mb, count(*) FILTER (WHERE svc = 'm') AS sms,
         count(*) FILTER (WHERE svc = 'c') AS nc
  FROM (
    SELECT 'c' AS svc, user_id, call_date AS d, duration AS minutes, NULL AS mb
    FROM calls QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1
    UNION ALL
    SELECT 'i', user_id, session_date, NULL, mb_used
    FROM internet QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1
    UNION ALL
    SELECT 'm', user_id, message_date, NULL, NULL
    FROM messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1)
  WHERE user_id IS NOT NULL AND d IS NOT NULL
  GROUP BY 1, 2)
SELECT user_id,
       ln(1 + greatest(0, sum(coalesce(ceil(mins), 0)) / count(*))) AS f_minutes,
       ln(1 + greatest(0, sum(coalesce(mb, 0)) / 1024 / count(*))) AS f_gb,
       ln(1 + greatest(0, sum(sms) / count(*))) AS f_sms
FROM mu WHERE user_id IN (SELECT user_id FROM users)
GROUP BY 1
"""


def check_stable(rows, k):
    members = defaultdict(list)
    for r in rows:
        members[r.segment].append((r.f_minutes, r.f_gb, r.f_sms))
    distinct = {p for ps in members.values() for p in ps}
    if len(distinct) >= k:
        assert sorted(members) == list(range(k))
    centres = {s: tuple(sum(p[i] for p in ps) / len(ps) for i in range(3)) for s, ps in members.items()}
    order = sorted(centres, key=lambda s: (centres[s][1], centres[s][0]))
    assert order == sorted(centres)
    for r in rows:
        p = (r.f_minutes, r.f_gb, r.f_sms)
        dists = {s: sum((a - b) ** 2 for a, b in zip(p, c)) for s, c in centres.items()}
        best = min(dists.values())
        assert dists[r.segment] <= best + 1e-9
        assert r.segment == min(s for s, d in dists.items() if d <= best + 1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_and_stable_segments(spark, scratch_dir, folder):
    base = data_dir(folder)
    out = insights.usage_segments_kmeans(spark, base, out_dir=scratch_dir)
    rows = out.collect()
    expected = {r[0]: r[1:] for r in duck_over(base).execute(FEATURES_SQL).fetchall()}
    assert {r.user_id for r in rows} == set(expected)
    for r in rows:
        for got, want in zip((r.f_minutes, r.f_gb, r.f_sms), expected[r.user_id]):
            assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    check_stable(rows, 5)


def test_small_made_up_points(spark):
    # Made-up points: three tight groups and a duplicate, k = 3.
    pts = [(1, 0.0, 0.0, 0.0), (2, 0.1, 0.0, 0.0), (3, 5.0, 5.0, 5.0), (4, 5.1, 5.0, 5.0),
           (5, 9.0, 1.0, 0.0), (6, 9.0, 1.0, 0.0)]
    df = spark.createDataFrame(pts, "user_id bigint, f_minutes double, f_gb double, f_sms double")
    rows = segments.usage_segments(df, k=3, seed=1).collect()
    check_stable(rows, 3)
    seg = {r.user_id: r.segment for r in rows}
    assert seg[1] == seg[2] and seg[3] == seg[4] and seg[5] == seg[6]
    assert len(set(seg.values())) == 3

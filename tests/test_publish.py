"""The report publisher writes each report's exact rows to its own table."""

from __future__ import annotations

import os

from tariffscope.plans import analysis
from tariffscope.plans import sql as report_sql
from tests.compare import assert_same
from tests.conftest import data_dir, duck_over


def test_each_written_report_matches_its_sql(spark, scratch_dir):
    base = data_dir("odd")
    con = duck_over(base)
    out = analysis.publish_analysis_reports(spark, base, scratch_dir)
    assert_same(out, con, report_sql.PUBLISH_ANALYSIS_REPORTS_SQL)
    for name, sql in report_sql.REPORT_SQL.items():
        assert_same(spark.read.parquet(os.path.join(scratch_dir, f"{name}.parquet")), con, sql)
    # A rerun replaces the tables rather than adding to them.
    again = analysis.publish_analysis_reports(spark, base, scratch_dir)
    assert sorted(again.collect()) == sorted(out.collect())

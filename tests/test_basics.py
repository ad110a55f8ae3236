"""The elementary queries return the rows of their SQL."""

from __future__ import annotations

import pytest

from tariffscope.plans import basics
from tests.compare import assert_same
from tests.conftest import data_dir, duck_over

CASES = [
    ("project_columns", basics.project_columns, basics.PROJECT_COLUMNS_SQL),
    ("filter_comparison", basics.filter_comparison, basics.FILTER_COMPARISON_SQL),
    ("filter_null", basics.filter_null, basics.FILTER_NULL_SQL),
    ("filter_boolean", basics.filter_boolean, basics.FILTER_BOOLEAN_SQL),
    ("filter_between", basics.filter_between, basics.FILTER_BETWEEN_SQL),
    ("case_when", basics.case_when, basics.CASE_WHEN_SQL),
    ("cte_chain", basics.cte_chain, basics.CTE_CHAIN_SQL),
    ("join_left_composite", basics.join_left_composite, basics.JOIN_LEFT_COMPOSITE_SQL),
    ("join_left_lookup", basics.join_left_lookup, basics.JOIN_LEFT_LOOKUP_SQL),
    ("join_inner", basics.join_inner, basics.JOIN_INNER_SQL),
    ("join_semi", basics.join_semi, basics.JOIN_SEMI_SQL),
    ("join_cross", basics.join_cross, basics.JOIN_CROSS_SQL),
    ("agg_group_sum", basics.agg_group_sum, basics.AGG_GROUP_SUM_SQL),
    ("agg_count", basics.agg_count, basics.AGG_COUNT_SQL),
    ("agg_count_filter", basics.agg_count_filter, basics.AGG_COUNT_FILTER_SQL),
    ("agg_count_distinct", basics.agg_count_distinct, basics.AGG_COUNT_DISTINCT_SQL),
    ("agg_avg", basics.agg_avg, basics.AGG_AVG_SQL),
    ("agg_min_max", basics.agg_min_max, basics.AGG_MIN_MAX_SQL),
    ("agg_having", basics.agg_having, basics.AGG_HAVING_SQL),
    ("sort_rows", basics.sort_rows, basics.SORT_ROWS_SQL),
    ("limit_rows", basics.limit_rows, basics.LIMIT_ROWS_SQL),
    ("union_distinct", basics.union_distinct, basics.UNION_DISTINCT_SQL),
    ("fn_month_start", basics.fn_month_start, basics.FN_MONTH_START_SQL),
    ("fn_date_offset", basics.fn_date_offset, basics.FN_DATE_OFFSET_SQL),
    ("fn_current_date", basics.fn_current_date, basics.FN_CURRENT_DATE_SQL),
    ("fn_arithmetic", basics.fn_arithmetic, basics.FN_ARITHMETIC_SQL),
    ("fn_modulo", basics.fn_modulo, basics.FN_MODULO_SQL),
    ("fn_ceil", basics.fn_ceil, basics.FN_CEIL_SQL),
    ("fn_round", basics.fn_round, basics.FN_ROUND_SQL),
    ("fn_cast", basics.fn_cast, basics.FN_CAST_SQL),
    ("fn_concat", basics.fn_concat, basics.FN_CONCAT_SQL),
    ("fn_random_uniform", basics.fn_random_uniform, basics.FN_RANDOM_UNIFORM_SQL),
    ("fn_series", basics.fn_series, basics.FN_SERIES_SQL),
    ("table_scan", basics.table_scan, basics.TABLE_SCAN_SQL),
    ("window_lag", basics.window_lag, basics.WINDOW_LAG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck_over(base), sql)

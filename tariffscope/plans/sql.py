"""Reference SQL for the analysis jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL over the tables registered as views under
their own names, what the job of the same name returns.  The tests run both
and compare.  Means are computed exactly in integer arithmetic and rounded
half away from zero, because DuckDB's ``avg`` on decimals is a double.
"""

from __future__ import annotations

from tariffscope.operators.billing import CURRENT_USERS_SQL, MONTHLY_BILLS_SQL
from tariffscope.operators.usage import (
    MONTHLY_CALL_MINUTES_SQL,
    MONTHLY_CALL_TENTHS_SQL,
    MONTHLY_DATA_MB_SQL,
    MONTHLY_DATED_MESSAGES_SQL,
    MONTHLY_MESSAGES_SQL,
    TOP_MONTHLY_DATA_GB_SQL,
)


def exact_mean_sql(total: str, count: str, scale_in: int, scale_out: int) -> str:
    """SQL for ``total / count`` rounded half away from zero to ``scale_out`` places.

    ``total`` has ``scale_in`` decimal places; null when ``count`` is 0.
    """
    units = f"CAST(({total}) * {10 ** scale_in} AS HUGEINT)"
    num = f"({units} * {10 ** max(0, scale_out - scale_in)})"
    den = f"(CAST({count} AS HUGEINT) * {10 ** max(0, scale_in - scale_out)})"
    q = f"((2 * abs({num}) + {den}) // (2 * {den}))"
    signed = f"(CASE WHEN {num} < 0 THEN -{q} ELSE {q} END)"
    step = "1" if scale_out == 0 else "0." + "0" * (scale_out - 1) + "1"
    return (
        f"(CASE WHEN {count} > 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) * {step} "
        f"AS DECIMAL(38,{scale_out})) END)"
    )


def exact_quotient_sql(num: str, den: str, scale: int) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``scale`` places,
    for two values with at most ``scale`` decimal places."""
    n = f"CAST(({num}) * {10 ** (2 * scale)} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** scale} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    step = "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({signed} AS DECIMAL(38,0)) * {step} AS DECIMAL(38,{scale}))"


SUBSCRIBER_PREVIEW_SQL = """
SELECT * FROM users ORDER BY user_id ASC NULLS LAST, updated_at ASC NULLS LAST LIMIT 20
"""

SUBSCRIBERS_MISSING_FIELDS_SQL = """
SELECT * FROM users WHERE churn_date IS NULL OR last_name IS NULL
"""

ACTIVE_SUBSCRIBER_RATIO_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE churn_date IS NULL) AS DOUBLE) / nullif(count(*), 0)
       AS active_clients_ratio
FROM ({CURRENT_USERS_SQL})
"""

MULTI_TARIFF_SUBSCRIBERS_SQL = """
SELECT user_id, count(tariff) AS tariff_count
FROM users WHERE churn_date IS NULL
GROUP BY user_id HAVING count(tariff) > 1
"""

INVALID_CALLS_SQL = """
SELECT * FROM calls WHERE duration = 0 OR call_date IS NULL OR duration IS NULL
"""

CALL_DURATION_RANGE_SQL = """
SELECT min(duration) AS min_duration, max(duration) AS max_duration FROM calls
"""

BILLS_WITH_CHURN_SQL = f"""
SELECT b.*, cu.churn_date
FROM ({MONTHLY_BILLS_SQL}) b JOIN ({CURRENT_USERS_SQL}) cu ON b.user_id = cu.user_id
"""

TARIFF_OVERSPEND_SUMMARY_SQL = f"""
SELECT tariff, count(DISTINCT user_id) AS total_users,
       {exact_mean_sql("sum(total_cost)", "count(*)", 4, 2)} AS avg_total_cost,
       {exact_mean_sql("sum(total_cost - rub_monthly_fee)", "count(*)", 4, 2)} AS avg_overcost
FROM ({BILLS_WITH_CHURN_SQL})
WHERE churn_date IS NULL AND total_cost > rub_monthly_fee
GROUP BY tariff
"""

BILL_VS_TARIFF_AVERAGE_SQL = f"""
WITH b AS ({MONTHLY_BILLS_SQL}),
m AS (SELECT *,
        {exact_mean_sql("sum(total_cost) OVER (PARTITION BY tariff, dt_month)",
                        "count(total_cost) OVER (PARTITION BY tariff, dt_month)", 4, 6)} AS avg_cost_by_tariff_month
      FROM b)
SELECT user_id, dt_month, tariff, total_cost, avg_cost_by_tariff_month,
       CAST(total_cost - avg_cost_by_tariff_month AS DECIMAL(38,6)) AS deviation_from_avg
FROM m
"""


def _month_average_sql(monthly_sql: str, value: str, scale_in: int, mean_name: str) -> str:
    mean = exact_mean_sql(
        f"sum({value}) OVER (PARTITION BY dt_month)",
        f"count({value}) OVER (PARTITION BY dt_month)",
        scale_in,
        2,
    )
    return f"""
WITH m AS ({monthly_sql}), a AS (SELECT *, {mean} AS {mean_name} FROM m)
SELECT user_id, dt_month, {value}, {mean_name},
       CAST({value} - {mean_name} AS DECIMAL(38,2)) AS deviation
FROM a
"""


CALLS_VS_MONTH_AVERAGE_SQL = _month_average_sql(
    MONTHLY_CALL_MINUTES_SQL, "month_duration", 0, "avg_duration_by_month"
)
DATA_VS_MONTH_AVERAGE_SQL = _month_average_sql(
    MONTHLY_DATA_MB_SQL, "month_mb_traffic", 2, "avg_traffic_by_month"
)
MESSAGES_VS_MONTH_AVERAGE_SQL = _month_average_sql(
    MONTHLY_MESSAGES_SQL, "month_sms", 0, "avg_sms_by_month"
)

DATA_USAGE_TREND_SQL = f"""
WITH m AS ({MONTHLY_DATA_MB_SQL}),
w AS (SELECT *, lag(month_mb_traffic) OVER (PARTITION BY user_id ORDER BY dt_month ASC NULLS LAST) AS prev
      FROM m)
SELECT user_id, dt_month, month_mb_traffic,
       {exact_mean_sql("coalesce(month_mb_traffic, 0) + coalesce(prev, 0)",
                       "(CAST(month_mb_traffic IS NOT NULL AS INT) + CAST(prev IS NOT NULL AS INT))",
                       2, 2)} AS rolling_avg,
       CAST(month_mb_traffic - prev AS DECIMAL(23,2)) AS traffic_change
FROM w
"""

# Each report of the subscriber analysis and the SQL stating its rows.
REPORT_SQL = {
    "subscriber_preview": SUBSCRIBER_PREVIEW_SQL,
    "subscribers_missing_fields": SUBSCRIBERS_MISSING_FIELDS_SQL,
    "active_subscriber_ratio": ACTIVE_SUBSCRIBER_RATIO_SQL,
    "multi_tariff_subscribers": MULTI_TARIFF_SUBSCRIBERS_SQL,
    "invalid_calls": INVALID_CALLS_SQL,
    "call_duration_range": CALL_DURATION_RANGE_SQL,
    "monthly_call_tenths": MONTHLY_CALL_TENTHS_SQL,
    "top_monthly_data_gb": TOP_MONTHLY_DATA_GB_SQL,
    "monthly_dated_messages": MONTHLY_DATED_MESSAGES_SQL,
    "tariff_overspend_summary": TARIFF_OVERSPEND_SUMMARY_SQL,
    "bill_vs_tariff_average": BILL_VS_TARIFF_AVERAGE_SQL,
    "calls_vs_month_average": CALLS_VS_MONTH_AVERAGE_SQL,
    "data_vs_month_average": DATA_VS_MONTH_AVERAGE_SQL,
    "messages_vs_month_average": MESSAGES_VS_MONTH_AVERAGE_SQL,
    "data_usage_trend": DATA_USAGE_TREND_SQL,
}

PUBLISH_ANALYSIS_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in REPORT_SQL.items()
)

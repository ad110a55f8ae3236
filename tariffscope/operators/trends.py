"""Per-subscriber trends and rankings over the monthly usage totals.

Windows are partitioned by subscriber (one row per subscriber-month, so a
heavy subscriber is still only a dozen rows).  Rankings within a month are
computed in two stages so that no task holds a whole month: each
(month, salt) slice keeps its local top k, and the exact rank is taken over
those candidates only.  Every row whose true rank is at most k survives the
first stage (its local rank cannot exceed its true rank), and every row
above it does too, so the second stage ranks it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.columns import exact_mean, round_ratio, scaled_units, units_to_decimal
from tariffscope.operators.reports import usage_trend
from tariffscope.operators.usage import monthly_call_minutes, monthly_data_mb, monthly_messages
from tariffscope.plans.sql import exact_mean_sql, exact_quotient_sql
from tariffscope.sources.tables import BillingTables

RANK_SALTS = 64


def top_per_group(rows: DataFrame, group: str, value: str, k: int, salts: int = RANK_SALTS,
                  salt_key: str = "user_id") -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater value)
    is at most ``k``, with that rank, computed without gathering a group."""
    salted = rows.withColumn("_salt", F.abs(F.hash(salt_key)) % salts)
    local = Window.partitionBy(group, "_salt").orderBy(F.col(value).desc())
    candidates = salted.withColumn("_local", F.rank().over(local)).filter(F.col("_local") <= k)
    exact = Window.partitionBy(group).orderBy(F.col(value).desc())
    ranked = candidates.withColumn("rank", F.rank().over(exact).cast("int"))
    return ranked.filter(F.col("rank") <= k).drop("_salt", "_local")


def top_data_users_per_month(internet: DataFrame, k: int = 10) -> DataFrame:
    """The k heaviest data users of each month, ties sharing a rank."""
    monthly = monthly_data_mb(internet).filter(
        F.col("user_id").isNotNull() & F.col("dt_month").isNotNull() & F.col("month_mb_traffic").isNotNull()
    )
    top = top_per_group(monthly, "dt_month", "month_mb_traffic", k)
    return top.select("user_id", "dt_month", "month_mb_traffic", "rank")


def usage_trend_all_services(tables: BillingTables) -> DataFrame:
    """Monthly minutes, MB and messages per subscriber, each with a two-month
    moving mean and the change since the previous observed month."""
    parts = [
        monthly_call_minutes(tables.calls).select(
            F.lit("calls").alias("service"), "user_id", "dt_month",
            F.col("month_duration").cast("decimal(22,2)").alias("value"),
        ),
        monthly_data_mb(tables.internet).select(
            F.lit("internet").alias("service"), "user_id", "dt_month",
            F.col("month_mb_traffic").cast("decimal(22,2)").alias("value"),
        ),
        monthly_messages(tables.messages).select(
            F.lit("messages").alias("service"), "user_id", "dt_month",
            F.col("month_sms").cast("decimal(22,2)").alias("value"),
        ),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return usage_trend(union, "value", ["service", "user_id"], "rolling_avg", "change", 2)


def usage_spike_alerts(internet: DataFrame, lookback: int = 3, factor: int = 3) -> DataFrame:
    """Subscriber-months whose MB exceed ``factor`` times the mean of the
    ``lookback`` preceding observed months."""
    monthly = monthly_data_mb(internet).filter(F.col("user_id").isNotNull() & F.col("dt_month").isNotNull())
    w = Window.partitionBy("user_id").orderBy("dt_month").rowsBetween(-lookback, -1)
    base = monthly.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_rows"),
        F.sum("month_mb_traffic").over(w).alias("_sum"),
        F.count("month_mb_traffic").over(w).alias("_cnt"),
    )
    mb = F.col("month_mb_traffic")
    spikes = base.filter(
        (F.col("_rows") == lookback)
        & (F.col("_cnt") > 0)
        & (F.col("_sum") > 0)
        & (mb * F.col("_cnt") > F.col("_sum") * F.lit(factor))
    )
    ratio_units = round_ratio(scaled_units(mb, 2) * F.col("_cnt") * F.lit(100), scaled_units(F.col("_sum"), 2))
    return spikes.select(
        "user_id",
        "dt_month",
        "month_mb_traffic",
        exact_mean("_sum", "_cnt", 2, 2).alias("baseline_mb"),
        units_to_decimal(ratio_units, 2).alias("ratio"),
    )


_FIRST_SESSIONS = "SELECT * FROM internet QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1"
_MONTHLY_MB = f"""
SELECT user_id, CAST(date_trunc('month', session_date) AS DATE) AS dt_month,
       CAST(sum(mb_used) AS DECIMAL(22,2)) AS month_mb_traffic
FROM ({_FIRST_SESSIONS}) GROUP BY 1, 2
"""

TOP_DATA_USERS_PER_MONTH_SQL = f"""
SELECT user_id, dt_month, month_mb_traffic, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY dt_month ORDER BY month_mb_traffic DESC) AS INTEGER) AS rank
  FROM ({_MONTHLY_MB})
  WHERE user_id IS NOT NULL AND dt_month IS NOT NULL AND month_mb_traffic IS NOT NULL)
WHERE rank <= 10
"""

_FIRST_CALLS = "SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1"
_FIRST_MESSAGES = "SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1"

USAGE_TREND_ALL_SERVICES_SQL = f"""
WITH v AS (
  SELECT 'calls' AS service, user_id, CAST(date_trunc('month', call_date) AS DATE) AS dt_month,
         CAST(ceil(sum(duration)) AS DECIMAL(22,2)) AS value FROM ({_FIRST_CALLS}) GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'internet', user_id, dt_month, month_mb_traffic FROM ({_MONTHLY_MB})
  UNION ALL
  SELECT 'messages', user_id, CAST(date_trunc('month', message_date) AS DATE),
         CAST(count(*) AS DECIMAL(22,2)) FROM ({_FIRST_MESSAGES}) GROUP BY 1, 2, 3),
w AS (SELECT *, lag(value) OVER (PARTITION BY service, user_id ORDER BY dt_month ASC NULLS LAST) AS prev FROM v)
SELECT service, user_id, dt_month, value,
       {exact_mean_sql("coalesce(value, 0) + coalesce(prev, 0)",
                       "(CAST(value IS NOT NULL AS INT) + CAST(prev IS NOT NULL AS INT))", 2, 2)} AS rolling_avg,
       CAST(value - prev AS DECIMAL(23,2)) AS change
FROM w
"""

USAGE_SPIKE_ALERTS_SQL = f"""
WITH m AS (SELECT * FROM ({_MONTHLY_MB}) WHERE user_id IS NOT NULL AND dt_month IS NOT NULL),
w AS (SELECT *,
        count(*) OVER (PARTITION BY user_id ORDER BY dt_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rows_,
        sum(month_mb_traffic) OVER (PARTITION BY user_id ORDER BY dt_month
                                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS s,
        count(month_mb_traffic) OVER (PARTITION BY user_id ORDER BY dt_month
                                      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS c
      FROM m)
SELECT user_id, dt_month, month_mb_traffic,
       {exact_mean_sql("s", "c", 2, 2)} AS baseline_mb,
       {exact_quotient_sql("month_mb_traffic * c", "s", 2)} AS ratio
FROM w WHERE rows_ = 3 AND c > 0 AND s > 0 AND month_mb_traffic * c > 3 * s
"""

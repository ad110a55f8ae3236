"""Subscriber base analytics: cohorts, churn, dormancy, usage by city and age.

Subscriber movements are counted from current records (latest version per
``user_id``).  Whole-base figures are computed from small per-month counts
(a few hundred rows at most, one per calendar month in the data) instead of
pairing every subscriber with every month.  Usage breakdowns first reduce
the usage to one row per subscriber and day or month (map-side combined), so
the join with the subscriber table sees one row per subscriber-period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.columns import exact_mean
from tariffscope.operators.usage import usage_records
from tariffscope.plans.sql import exact_mean_sql
from tariffscope.sources.schemas import SERVICES
from tariffscope.sources.tables import BillingTables, current_subscribers, first_deliveries


def month_index(c: str | Column) -> Column:
    """Months since year 0 of a date's month, for month arithmetic."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def month_grid(first: str | Column, last: dt.date) -> Column:
    """Array of first days of months from ``first`` through ``last``."""
    first = F.col(first) if isinstance(first, str) else first
    return F.sequence(first, F.lit(last), F.expr("INTERVAL 1 MONTH"))


def cohort_retention(users: DataFrame, to_month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Share of each registration-month cohort still active at the end of
    each month from the cohort month through ``to_month``.

    Churns are counted per (cohort, month of churn) -- a churn before the
    cohort month counts from the cohort month -- and accumulated along the
    cohort's months with a running sum, so only the small per-cohort table
    is expanded by month.
    """
    current = current_subscribers(users, ("reg_date", "churn_date")).filter(F.col("reg_date").isNotNull())
    cohorts = current.select(
        F.trunc("reg_date", "month").alias("cohort_month"),
        F.when(
            F.col("churn_date").isNotNull(),
            F.greatest(F.trunc("churn_date", "month"), F.trunc("reg_date", "month")),
        ).alias("_churn_month"),
    ).filter(F.col("cohort_month") <= F.lit(to_month))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    churns = (
        cohorts.filter(F.col("_churn_month").isNotNull())
        .groupBy("cohort_month", F.col("_churn_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("_churned"))
    )
    grid = sizes.select(
        "cohort_month", "cohort_size", F.explode(month_grid("cohort_month", to_month)).alias("month")
    )
    w = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(churns, ["cohort_month", "month"], "left")
    gone = F.sum(F.coalesce("_churned", F.lit(0))).over(w)
    return joined.select(
        "cohort_month",
        "month",
        (month_index("month") - month_index("cohort_month")).cast("int").alias("months_since"),
        "cohort_size",
        (F.col("cohort_size") - gone).cast("bigint").alias("retained"),
        ((F.col("cohort_size") - gone) / F.col("cohort_size")).cast("double").alias("retention"),
    )


def monthly_churn_rate(
    users: DataFrame,
    from_month: dt.date = dt.date(2024, 1, 1),
    to_month: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Per month: subscribers active at its start, churned during it, the rate
    and new registrations.

    active_at_start(m) = registered before m minus those also gone before m
    (churn and registration both before m); each term is a count by month,
    summed over the months before m.
    """
    spark = users.sparkSession
    current = current_subscribers(users, ("reg_date", "churn_date")).filter(F.col("reg_date").isNotNull())
    reg_m = F.trunc("reg_date", "month")
    churn_m = F.trunc("churn_date", "month")
    events = current.select(
        reg_m.alias("_reg"),
        F.when(F.col("churn_date").isNotNull(), F.greatest(reg_m, churn_m)).alias("_gone"),
        churn_m.alias("_churn"),
        (F.col("reg_date") < churn_m).alias("_reg_before_churn_month"),
    )
    registered = events.groupBy(F.col("_reg").alias("k")).agg(F.count(F.lit(1)).alias("_n_reg"))
    gone = events.filter(F.col("_gone").isNotNull()).groupBy(F.col("_gone").alias("k")).agg(
        F.count(F.lit(1)).alias("_n_gone")
    )
    churned = events.filter(F.col("_reg_before_churn_month")).groupBy(F.col("_churn").alias("k")).agg(
        F.count(F.lit(1)).alias("_n_churn")
    )
    per_month = (
        registered.join(gone, "k", "full").join(churned, "k", "full").na.fill(0, ["_n_reg", "_n_gone", "_n_churn"])
    )
    months = spark.range(1).select(F.explode(month_grid(F.lit(from_month), to_month)).alias("month"))
    # One row per calendar month that has a registration or a departure, so
    # its size is bounded by the calendar, not by the number of subscribers.
    small = F.broadcast(per_month)
    joined = months.join(small, small.k <= months.month, "left")
    agg = joined.groupBy("month").agg(
        F.sum(F.when(F.col("k") < F.col("month"), F.col("_n_reg") - F.col("_n_gone"))).alias("_active"),
        F.sum(F.when(F.col("k") == F.col("month"), F.col("_n_churn"))).alias("_churned"),
        F.sum(F.when(F.col("k") == F.col("month"), F.col("_n_reg"))).alias("_new"),
    )
    active = F.coalesce("_active", F.lit(0)).cast("bigint")
    left = F.coalesce("_churned", F.lit(0)).cast("bigint")
    return agg.select(
        "month",
        active.alias("active_at_start"),
        left.alias("churned"),
        F.when(active > 0, left / active).cast("double").alias("churn_rate"),
        F.coalesce("_new", F.lit(0)).cast("bigint").alias("new_subscribers"),
    )


def last_usage_month(tables: BillingTables) -> DataFrame:
    """Latest usage month per subscriber over every dated delivery."""
    parts = [
        tables.feed(service).select("user_id", F.trunc(date_col, "month").alias("_m"))
        for service, (date_col, _) in SERVICES.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.filter(F.col("user_id").isNotNull() & F.col("_m").isNotNull())
        .groupBy("user_id")
        .agg(F.max("_m").alias("last_usage_month"))
    )


def dormant_subscribers(tables: BillingTables, as_of_month: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Active subscribers with no usage since ``as_of_month``, or none at all."""
    active = current_subscribers(tables.users, ("churn_date", "tariff", "reg_date")).filter(F.col("churn_date").isNull())
    joined = active.join(last_usage_month(tables), "user_id", "left")
    return joined.filter(
        F.col("last_usage_month").isNull() | (F.col("last_usage_month") < F.lit(as_of_month))
    ).select("user_id", "tariff", "reg_date", "last_usage_month")


def age_band(age: str | Column) -> Column:
    """The analysis's age bands: under 25, 25 to 45 inclusive, over 45."""
    age = F.col(age) if isinstance(age, str) else age
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 25, "under_25")
        .when(age <= 45, "25_45")
        .otherwise("over_45")
    )


def messages_by_age_band(tables: BillingTables) -> DataFrame:
    """Monthly messages, senders and messages per sender by age band."""
    per_sender = (
        first_deliveries(tables.messages)
        .filter(F.col("message_date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", F.trunc("message_date", "month").alias("dt_month"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ages = current_subscribers(tables.users, ("age",)).select("user_id", age_band("age").alias("age_band"))
    joined = per_sender.join(ages, "user_id", "inner")
    agg = joined.groupBy("age_band", "dt_month").agg(
        F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("senders")
    )
    return agg.select(
        "age_band", "dt_month", "messages", "senders",
        exact_mean("messages", "senders", 0, 2).alias("per_sender"),
    )


def daily_usage_by_city(tables: BillingTables) -> DataFrame:
    """Daily minutes, MB, messages and active subscribers per city as stored."""
    records = usage_records(tables).filter(F.col("usage_date").isNotNull() & F.col("user_id").isNotNull())
    per_user_day = records.groupBy("user_id", "usage_date").agg(
        F.sum("minutes").alias("_minutes"),
        F.sum("mb").alias("_mb"),
        F.count_if(F.col("service") == "messages").alias("_messages"),
    )
    cities = current_subscribers(tables.users, ("city",)).select("user_id", "city")
    joined = per_user_day.join(cities, "user_id", "inner")
    agg = joined.groupBy("city", "usage_date").agg(
        F.sum("_minutes").cast("decimal(38,2)").alias("minutes"),
        F.sum("_mb").cast("decimal(38,2)").alias("mb"),
        F.sum("_messages").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("subscribers"),
    )
    return agg


_CURRENT_USERS_SQL = (
    "SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1"
)

COHORT_RETENTION_SQL = f"""
WITH cu AS (SELECT * FROM ({_CURRENT_USERS_SQL}) WHERE reg_date IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', reg_date) AS DATE) AS cohort_month, churn_date FROM cu),
g AS (SELECT DISTINCT cohort_month, CAST(m AS DATE) AS month
      FROM c, generate_series(CAST(cohort_month AS TIMESTAMP), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)
      WHERE cohort_month <= DATE '2024-12-01')
SELECT g.cohort_month, g.month,
       CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since,
       count(*) AS cohort_size,
       count(*) FILTER (WHERE c.churn_date IS NULL OR c.churn_date > last_day(g.month)) AS retained,
       CAST(count(*) FILTER (WHERE c.churn_date IS NULL OR c.churn_date > last_day(g.month)) AS DOUBLE)
         / count(*) AS retention
FROM g JOIN c ON c.cohort_month = g.cohort_month
GROUP BY g.cohort_month, g.month
"""

MONTHLY_CHURN_RATE_SQL = f"""
WITH cu AS ({_CURRENT_USERS_SQL}),
m AS (SELECT CAST(t AS DATE) AS month
      FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) s(t)),
a AS (SELECT m.month,
        (SELECT count(*) FROM cu WHERE reg_date IS NOT NULL AND reg_date < m.month
           AND (churn_date IS NULL OR churn_date >= m.month)) AS active_at_start,
        (SELECT count(*) FROM cu WHERE reg_date IS NOT NULL AND reg_date < m.month
           AND churn_date >= m.month AND churn_date < m.month + INTERVAL 1 MONTH) AS churned,
        (SELECT count(*) FROM cu WHERE reg_date >= m.month AND reg_date < m.month + INTERVAL 1 MONTH)
           AS new_subscribers
      FROM m)
SELECT month, active_at_start, churned,
       CASE WHEN active_at_start > 0 THEN CAST(churned AS DOUBLE) / active_at_start END AS churn_rate,
       new_subscribers
FROM a
"""

DORMANT_SUBSCRIBERS_SQL = f"""
WITH u AS (SELECT user_id, CAST(date_trunc('month', call_date) AS DATE) AS m FROM calls
           UNION ALL SELECT user_id, CAST(date_trunc('month', session_date) AS DATE) FROM internet
           UNION ALL SELECT user_id, CAST(date_trunc('month', message_date) AS DATE) FROM messages),
l AS (SELECT user_id, max(m) AS last_usage_month FROM u WHERE m IS NOT NULL GROUP BY user_id)
SELECT cu.user_id, cu.tariff, cu.reg_date, l.last_usage_month
FROM ({_CURRENT_USERS_SQL}) cu LEFT JOIN l ON cu.user_id = l.user_id
WHERE cu.churn_date IS NULL AND (l.last_usage_month IS NULL OR l.last_usage_month < DATE '2024-10-01')
"""

_FIRST = "SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1"

MESSAGES_BY_AGE_BAND_SQL = f"""
WITH m AS (SELECT * FROM ({_FIRST.format(t="messages")}) WHERE message_date IS NOT NULL AND user_id IS NOT NULL),
j AS (SELECT CASE WHEN cu.age IS NULL THEN 'unknown' WHEN cu.age < 25 THEN 'under_25'
                  WHEN cu.age <= 45 THEN '25_45' ELSE 'over_45' END AS age_band,
             CAST(date_trunc('month', m.message_date) AS DATE) AS dt_month, m.user_id
      FROM m JOIN ({_CURRENT_USERS_SQL}) cu ON m.user_id = cu.user_id)
SELECT age_band, dt_month, count(*) AS messages, count(DISTINCT user_id) AS senders,
       {exact_mean_sql("count(*)", "count(DISTINCT user_id)", 0, 2)} AS per_sender
FROM j GROUP BY age_band, dt_month
"""

DAILY_USAGE_BY_CITY_SQL = f"""
WITH r AS (SELECT call_date AS d, duration AS minutes, NULL::DECIMAL(12,2) AS mb, 0 AS msg, user_id
           FROM ({_FIRST.format(t="calls")})
           UNION ALL SELECT session_date, NULL, mb_used, 0, user_id FROM ({_FIRST.format(t="internet")})
           UNION ALL SELECT message_date, NULL, NULL, 1, user_id FROM ({_FIRST.format(t="messages")}))
SELECT cu.city, r.d AS usage_date, CAST(sum(r.minutes) AS DECIMAL(38,2)) AS minutes,
       CAST(sum(r.mb) AS DECIMAL(38,2)) AS mb, CAST(sum(r.msg) AS BIGINT) AS messages,
       count(DISTINCT r.user_id) AS subscribers
FROM r JOIN ({_CURRENT_USERS_SQL}) cu ON r.user_id = cu.user_id
WHERE r.d IS NOT NULL
GROUP BY cu.city, r.d
"""

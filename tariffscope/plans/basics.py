"""Elementary queries over the billing tables.

Each of these is one relational step the analysis is built from -- a
projection, a filter, a join, an aggregate, a window, a set operation or a
scalar function -- run on its own over the whole tables, so it can be read,
run and checked in isolation.  Usage facts are read one row per id (the
earliest delivery) and subscribers as their current records, as everywhere
in the library.  Each query has beside it the DuckDB SQL stating its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffscope.functions import draws
from tariffscope.functions.columns import exact_mean, month_start
from tariffscope.operators import billing, generate, usage
from tariffscope.operators.billing import CURRENT_USERS_SQL, FIRST_CALLS_SQL, FIRST_SESSIONS_SQL
from tariffscope.plans.sql import exact_mean_sql
from tariffscope.sources.tables import current_subscribers, first_deliveries, load_tables, read_table

K = ["user_id", "dt_month"]


def _users(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current subscribers; with ``columns``, only these are read besides the id and version time."""
    return current_subscribers(load_tables(spark, base_dir).users, columns or None)


def _bills(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.monthly_bills(load_tables(spark, base_dir))


# Projections, filters and predicates ---------------------------------------

def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen, renamed and computed subscriber columns."""
    return _users(spark, base_dir, "first_name", "last_name", "city", "tariff", "age").select(
        "user_id", "first_name", "last_name", "city", F.col("tariff").alias("plan"),
        (F.col("age") * 12).alias("age_months"),
    )


PROJECT_COLUMNS_SQL = f"""
SELECT user_id, first_name, last_name, city, tariff AS plan, age * 12 AS age_months FROM ({CURRENT_USERS_SQL})
"""


def filter_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills above the plan's monthly fee."""
    return _bills(spark, base_dir).filter(F.col("total_cost") > F.col("rub_monthly_fee"))


FILTER_COMPARISON_SQL = f"SELECT * FROM ({billing.MONTHLY_BILLS_SQL}) WHERE total_cost > rub_monthly_fee"


def filter_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers who have left (a churn date is set)."""
    return _users(spark, base_dir).filter(F.col("churn_date").isNotNull())


FILTER_NULL_SQL = f"SELECT * FROM ({CURRENT_USERS_SQL}) WHERE churn_date IS NOT NULL"


def filter_boolean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Young subscribers with a plan, or active subscribers of 60 and over."""
    c = F.col
    return _users(spark, base_dir).filter(
        ((c("age") < 30) & c("tariff").isNotNull()) | ((c("age") >= 60) & c("churn_date").isNull())
    )


FILTER_BOOLEAN_SQL = f"""
SELECT * FROM ({CURRENT_USERS_SQL})
WHERE (age < 30 AND tariff IS NOT NULL) OR (age >= 60 AND churn_date IS NULL)
"""


def filter_between(spark: SparkSession, base_dir: str, low: int = 25, high: int = 45) -> DataFrame:
    """Subscribers aged ``low`` to ``high``, both included."""
    return _users(spark, base_dir).filter(F.col("age").between(low, high))


FILTER_BETWEEN_SQL = f"SELECT * FROM ({CURRENT_USERS_SQL}) WHERE age BETWEEN 25 AND 45"


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's age band; the first matching branch wins."""
    age = F.col("age")
    band = (
        F.when(age < 25, "under 25").when(age <= 45, "25 to 45").when(age > 45, "over 45").otherwise("unknown")
    )
    return _users(spark, base_dir, "age").select("user_id", band.alias("age_band"))


CASE_WHEN_SQL = f"""
SELECT user_id, CASE WHEN age < 25 THEN 'under 25' WHEN age <= 45 THEN '25 to 45'
                     WHEN age > 45 THEN 'over 45' ELSE 'unknown' END AS age_band
FROM ({CURRENT_USERS_SQL})
"""


def cte_chain(spark: SparkSession, base_dir: str, min_minutes: int = 500) -> DataFrame:
    """Subscriber-months with more than ``min_minutes`` call minutes."""
    monthly = usage.monthly_call_minutes(load_tables(spark, base_dir).calls)
    return monthly.filter(F.col("month_duration") > min_minutes)


CTE_CHAIN_SQL = f"WITH md AS ({usage.MONTHLY_CALL_MINUTES_SQL}) SELECT * FROM md WHERE month_duration > 500"


# Joins ----------------------------------------------------------------------

def join_left_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active subscriber-month with its call minutes, or null."""
    tables = load_tables(spark, base_dir)
    months = usage.activity_months(tables)
    minutes = usage.monthly_call_minutes(tables.calls)
    return months.join(minutes, K, "left").select(*K, "month_duration")


JOIN_LEFT_COMPOSITE_SQL = f"""
SELECT am.user_id, am.dt_month, md.month_duration
FROM ({usage.ACTIVITY_MONTHS_SQL}) am
LEFT JOIN ({usage.MONTHLY_CALL_MINUTES_SQL}) md ON am.user_id = md.user_id AND am.dt_month = md.dt_month
"""


def join_left_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber-month usage with the subscriber's plan, or null."""
    tables = load_tables(spark, base_dir)
    plans = current_subscribers(tables.users, ("tariff",)).select("user_id", "tariff")
    return usage.monthly_usage(tables).join(plans, "user_id", "left").select(
        *K, "month_duration", "month_mb_traffic", "month_sms", "tariff"
    )


JOIN_LEFT_LOOKUP_SQL = f"""
SELECT us.user_id, us.dt_month, us.month_duration, us.month_mb_traffic, us.month_sms, cu.tariff
FROM ({usage.MONTHLY_USAGE_SQL}) us LEFT JOIN ({CURRENT_USERS_SQL}) cu ON us.user_id = cu.user_id
"""


def join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers on a known plan, with the plan's prices."""
    return billing.priced_subscribers(load_tables(spark, base_dir), ()).select(
        "user_id", "tariff", "rub_monthly_fee", "rub_per_minute", "rub_per_gb", "rub_per_message"
    )


JOIN_INNER_SQL = f"""
SELECT cu.user_id, cu.tariff, t.rub_monthly_fee, t.rub_per_minute, t.rub_per_gb, t.rub_per_message
FROM ({CURRENT_USERS_SQL}) cu JOIN tariffs t ON cu.tariff = t.tariff_name
"""


def join_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills of subscribers who are still active."""
    active = _users(spark, base_dir, "churn_date").filter(F.col("churn_date").isNull()).select("user_id")
    return _bills(spark, base_dir).join(active, "user_id", "left_semi")


JOIN_SEMI_SQL = f"""
SELECT * FROM ({billing.MONTHLY_BILLS_SQL})
WHERE user_id IN (SELECT user_id FROM ({CURRENT_USERS_SQL}) WHERE churn_date IS NULL)
"""


def join_cross(spark: SparkSession, base_dir: str, days: int = 10) -> DataFrame:
    """Each subscriber's first ``days`` days after registration.

    The pairing with the day numbers is a per-row ``explode``, not a join:
    every subscriber yields exactly ``days`` rows where it sits.
    """
    return _users(spark, base_dir, "reg_date").select(
        "user_id", "reg_date", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day_no")
    ).select("user_id", "day_no", F.date_add("reg_date", F.col("day_no")).alias("day"))


JOIN_CROSS_SQL = f"""
SELECT cu.user_id, CAST(d.day_no AS INTEGER) AS day_no, CAST(cu.reg_date + CAST(d.day_no AS INTEGER) AS DATE) AS day
FROM ({CURRENT_USERS_SQL}) cu, range(1, 11) d(day_no)
"""


# Aggregations ---------------------------------------------------------------

def agg_group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact call minutes per subscriber-month (no rounding)."""
    calls = first_deliveries(load_tables(spark, base_dir).calls)
    return calls.groupBy("user_id", month_start("call_date").alias("dt_month")).agg(
        F.sum("duration").cast("decimal(22,2)").alias("minutes")
    )


AGG_GROUP_SUM_SQL = f"""
SELECT user_id, CAST(date_trunc('month', call_date) AS DATE) AS dt_month, CAST(sum(duration) AS DECIMAL(22,2)) AS minutes
FROM ({FIRST_CALLS_SQL}) GROUP BY 1, 2
"""


def agg_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers and churn dates per plan name."""
    return _users(spark, base_dir, "tariff", "churn_date").groupBy("tariff").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count("churn_date").alias("churn_dates")
    )


AGG_COUNT_SQL = f"""
SELECT tariff, count(*) AS subscribers, count(churn_date) AS churn_dates FROM ({CURRENT_USERS_SQL}) GROUP BY 1
"""


def agg_count_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active subscribers, with the total for reference."""
    return _users(spark, base_dir, "churn_date").agg(
        F.count_if(F.col("churn_date").isNull()).alias("active"), F.count(F.lit(1)).alias("total")
    )


AGG_COUNT_FILTER_SQL = f"""
SELECT count(*) FILTER (WHERE churn_date IS NULL) AS active, count(*) AS total FROM ({CURRENT_USERS_SQL})
"""


def agg_count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed subscribers per plan."""
    return _bills(spark, base_dir).groupBy("tariff").agg(F.countDistinct("user_id").alias("subscribers"))


AGG_COUNT_DISTINCT_SQL = f"""
SELECT tariff, count(DISTINCT user_id) AS subscribers FROM ({billing.MONTHLY_BILLS_SQL}) GROUP BY 1
"""


def agg_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean bill per plan, exact, to 2 places."""
    sums = _bills(spark, base_dir).groupBy("tariff").agg(
        F.sum("total_cost").alias("_total"), F.count("total_cost").alias("_n")
    )
    return sums.select("tariff", exact_mean("_total", "_n", 4, 2).alias("mean_bill"))


AGG_AVG_SQL = f"""
SELECT tariff, {exact_mean_sql("sum(total_cost)", "count(total_cost)", 4, 2)} AS mean_bill
FROM ({billing.MONTHLY_BILLS_SQL}) GROUP BY 1
"""


def agg_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest session volume and date."""
    sessions = first_deliveries(load_tables(spark, base_dir).internet)
    return sessions.agg(
        F.min("mb_used").alias("min_mb"), F.max("mb_used").alias("max_mb"),
        F.min("session_date").alias("first_day"), F.max("session_date").alias("last_day"),
    )


AGG_MIN_MAX_SQL = f"""
SELECT min(mb_used) AS min_mb, max(mb_used) AS max_mb, min(session_date) AS first_day, max(session_date) AS last_day
FROM ({FIRST_SESSIONS_SQL})
"""


def agg_having(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers with more than one call."""
    calls = first_deliveries(load_tables(spark, base_dir).calls)
    return calls.groupBy("user_id").agg(F.count(F.lit(1)).alias("calls")).filter(F.col("calls") > 1)


AGG_HAVING_SQL = f"SELECT user_id, count(*) AS calls FROM ({FIRST_CALLS_SQL}) GROUP BY 1 HAVING count(*) > 1"


# Sorts, limits and set operations -------------------------------------------

def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber-month data use, heaviest first, then by subscriber."""
    monthly = usage.monthly_data_mb(load_tables(spark, base_dir).internet)
    return monthly.orderBy(F.col("month_mb_traffic").desc_nulls_first(), F.col("user_id").asc_nulls_last())


SORT_ROWS_SQL = f"""
SELECT * FROM ({usage.MONTHLY_DATA_MB_SQL}) ORDER BY month_mb_traffic DESC NULLS FIRST, user_id ASC NULLS LAST
"""


def limit_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` calls with the lowest ids."""
    calls = first_deliveries(load_tables(spark, base_dir).calls)
    return calls.orderBy("id").limit(n)


LIMIT_ROWS_SQL = f"SELECT * FROM ({FIRST_CALLS_SQL}) ORDER BY id LIMIT 10"


def union_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct (subscriber, day) with a call, session or message."""
    t = load_tables(spark, base_dir)
    days = (
        t.calls.select("user_id", F.col("call_date").alias("usage_date"))
        .union(t.internet.select("user_id", "session_date"))
        .union(t.messages.select("user_id", "message_date"))
    )
    return days.distinct()


UNION_DISTINCT_SQL = """
SELECT user_id, call_date AS usage_date FROM calls
UNION SELECT user_id, session_date FROM internet
UNION SELECT user_id, message_date FROM messages
"""


# Scalar and table functions --------------------------------------------------

def fn_month_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's date and the first day of its month."""
    calls = first_deliveries(load_tables(spark, base_dir).calls)
    return calls.select("id", "call_date", month_start("call_date").alias("month_start"))


FN_MONTH_START_SQL = f"""
SELECT id, call_date, CAST(date_trunc('month', call_date) AS DATE) AS month_start FROM ({FIRST_CALLS_SQL})
"""


def fn_date_offset(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Each subscriber's trial end (``days`` after registration) and the day before registration."""
    return _users(spark, base_dir, "reg_date").select(
        "user_id", F.date_add("reg_date", days).alias("trial_end"), F.date_sub("reg_date", 1).alias("day_before")
    )


FN_DATE_OFFSET_SQL = f"""
SELECT user_id, CAST(reg_date + 30 AS DATE) AS trial_end, CAST(reg_date - 1 AS DATE) AS day_before
FROM ({CURRENT_USERS_SQL})
"""


def fn_current_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's days since registration, as of today."""
    return _users(spark, base_dir, "reg_date").select(
        "user_id", F.datediff(F.current_date(), "reg_date").alias("days_since_registration")
    )


FN_CURRENT_DATE_SQL = f"""
SELECT user_id, CAST(current_date - reg_date AS INTEGER) AS days_since_registration FROM ({CURRENT_USERS_SQL})
"""


def fn_arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan prices combined: yearly fee, fee plus 100 minutes, fee less 10, daily fee."""
    t = load_tables(spark, base_dir).tariffs
    fee = F.col("rub_monthly_fee")
    return t.select(
        "tariff_name",
        (fee * 12).alias("yearly_fee"),
        (fee + F.col("rub_per_minute") * 100).cast("decimal(22,2)").alias("fee_with_100_minutes"),
        (fee - 10).alias("fee_less_10"),
        (fee.cast("double") / 30).alias("daily_fee"),
    )


FN_ARITHMETIC_SQL = """
SELECT tariff_name, rub_monthly_fee * 12 AS yearly_fee,
       CAST(rub_monthly_fee + rub_per_minute * 100 AS DECIMAL(22,2)) AS fee_with_100_minutes,
       rub_monthly_fee - 10 AS fee_less_10, CAST(rub_monthly_fee AS DOUBLE) / 30 AS daily_fee
FROM tariffs
"""


def fn_modulo(spark: SparkSession, base_dir: str, buckets: int = 3) -> DataFrame:
    """Each subscriber's bucket: the remainder of its id by ``buckets``."""
    return _users(spark, base_dir).select("user_id", (F.col("user_id") % buckets).alias("bucket"))


FN_MODULO_SQL = f"SELECT user_id, user_id % 3 AS bucket FROM ({CURRENT_USERS_SQL})"


def fn_ceil(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call's duration rounded up to whole minutes."""
    calls = first_deliveries(load_tables(spark, base_dir).calls)
    return calls.select("id", "duration", F.ceil("duration").cast("bigint").alias("billed_minutes"))


FN_CEIL_SQL = f"SELECT id, duration, CAST(ceil(duration) AS BIGINT) AS billed_minutes FROM ({FIRST_CALLS_SQL})"


def fn_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's volume in GB of 1024 MB, rounded half away from zero to 2 places."""
    sessions = first_deliveries(load_tables(spark, base_dir).internet)
    gb = F.round(F.col("mb_used").cast("decimal(24,2)") * F.lit(0.0009765625).cast("decimal(11,10)"), 2)
    return sessions.select("id", "mb_used", gb.cast("decimal(22,2)").alias("gb_used"))


FN_ROUND_SQL = f"""
SELECT id, mb_used, CAST(round(CAST(mb_used AS DECIMAL(24,2)) * 0.0009765625, 2) AS DECIMAL(22,2)) AS gb_used
FROM ({FIRST_SESSIONS_SQL})
"""


def fn_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber values cast: age as a double, registration as a timestamp,
    last update as a date, id as text."""
    return _users(spark, base_dir, "age", "reg_date").select(
        "user_id",
        F.col("age").cast("double").alias("age_real"),
        F.col("reg_date").cast("timestamp_ntz").alias("registered_at"),
        F.col("updated_at").cast("date").alias("updated_on"),
        F.col("user_id").cast("string").alias("user_key"),
    )


FN_CAST_SQL = f"""
SELECT user_id, CAST(age AS DOUBLE) AS age_real, CAST(reg_date AS TIMESTAMP) AS registered_at,
       CAST(updated_at AS DATE) AS updated_on, CAST(user_id AS VARCHAR) AS user_key
FROM ({CURRENT_USERS_SQL})
"""


def fn_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """A display login per subscriber: a prefix and the id."""
    return _users(spark, base_dir).select(
        "user_id", F.concat(F.lit("User_"), F.col("user_id").cast("string")).alias("login")
    )


FN_CONCAT_SQL = f"SELECT user_id, 'User_' || CAST(user_id AS VARCHAR) AS login FROM ({CURRENT_USERS_SQL})"


def fn_random_uniform(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """One reproducible uniform draw in [0, 1) per subscriber."""
    return _users(spark, base_dir).select("user_id", draws.uniform(seed, "user", "user_id").alias("u"))


FN_RANDOM_UNIFORM_SQL = f"""
SELECT user_id, {generate._draw_sql(42, "user", "user_id")} AS u FROM ({CURRENT_USERS_SQL})
"""


def fn_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers of every age from the youngest to the oldest, zeros included.

    The ages are a series between the observed bounds (one small aggregate),
    left-joined to the per-age counts.
    """
    users = _users(spark, base_dir, "age")
    counts = users.filter(F.col("age").isNotNull()).groupBy("age").agg(F.count(F.lit(1)).alias("subscribers"))
    ages = counts.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("age")
    )
    return ages.join(counts, "age", "left").select("age", F.coalesce("subscribers", F.lit(0)).alias("subscribers"))


FN_SERIES_SQL = f"""
WITH cu AS ({CURRENT_USERS_SQL}),
c AS (SELECT age, count(*) AS subscribers FROM cu WHERE age IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(a AS INTEGER) AS age FROM (SELECT min(age) AS lo, max(age) AS hi FROM c), range(lo, hi + 1) t(a))
SELECT s.age, coalesce(c.subscribers, 0) AS subscribers FROM s LEFT JOIN c ON s.age = c.age
"""


# Windows ---------------------------------------------------------------------

def window_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's monthly data use beside that of the previous observed month.

    The null month comes last.
    """
    monthly = usage.monthly_data_mb(load_tables(spark, base_dir).internet)
    months = Window.partitionBy("user_id").orderBy(F.col("dt_month").asc_nulls_last())
    return monthly.withColumn("previous_mb_traffic", F.lag("month_mb_traffic").over(months))


WINDOW_LAG_SQL = f"""
SELECT *, lag(month_mb_traffic) OVER (PARTITION BY user_id ORDER BY dt_month NULLS LAST) AS previous_mb_traffic
FROM ({usage.MONTHLY_DATA_MB_SQL})
"""


# Scans -----------------------------------------------------------------------

def table_scan(spark: SparkSession, base_dir: str, name: str = "calls") -> DataFrame:
    """Every row of table ``name``, read with its declared schema."""
    return read_table(spark, base_dir, name)


TABLE_SCAN_SQL = "SELECT * FROM calls"

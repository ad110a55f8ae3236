"""Data-quality audits: the constraints the billing database declares, and the
anomalies a raw network feed carries, reported as rows instead of rejected.

Each audit returns the offending rows so they can be fixed or quarantined.
Usage ids are folded to one row each (``usage_records``) before they are
checked, so a redelivered record is reported once.

Plan shape: key checks sort each table by its well-spread key once.  Checks
against the subscriber table join on ``user_id``; where only a per-subscriber
answer is needed, the usage is first aggregated per subscriber (map-side) so
the join sees one row per subscriber instead of one per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.text import cleaned
from tariffscope.operators.usage import usage_records
from tariffscope.sources.schemas import PRIMARY_KEYS, TEXT_LIMITS
from tariffscope.sources.tables import BillingTables, current_subscribers

SERVICE_NAMES = ["calls", "internet", "messages"]


def key_violations(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values of ``table`` that are null or occur in more than one row.

    ``row_count`` counts rows with the key; ``distinct_rows`` counts distinct
    whole rows among them.  One sort by key finds the rows that share theirs with a
    neighbour, and only these are grouped.  Rows without a key need no search.
    """
    by_key = Window.partitionBy(key).orderBy(key)
    shared = F.coalesce(F.lag(F.lit(True)).over(by_key), F.lead(F.lit(True)).over(by_key))
    repeated = table.where(F.col(key).isNotNull()).withColumn("_shared", shared).where("_shared").drop("_shared")
    per_row = repeated.union(table.where(F.col(key).isNull())).groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        "row_count",
        "distinct_rows",
    )


def primary_key_violations(tables: BillingTables) -> DataFrame:
    """Missing or repeated keys in any of the five tables."""
    parts = [
        key_violations(getattr(tables, name), name, key) for name, key in PRIMARY_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(tables: BillingTables) -> DataFrame:
    """Usage records whose non-null ``user_id`` matches no subscriber row.

    The distinct user ids seen in usage are aggregated first (one row per
    subscriber), anti-joined with the subscriber ids, and only the orphans
    are joined back to the records.  The orphan set is derived, so its size
    is left to adaptive execution, which broadcasts it when the measured
    size is small; checking it up front would run the whole fold twice.
    """
    records = usage_records(tables).filter(F.col("user_id").isNotNull())
    used_ids = records.select("user_id").distinct()
    known = tables.users.select("user_id").distinct()
    orphans = used_ids.join(known, "user_id", "left_anti")
    matched = records.join(orphans, "user_id", "left_semi")
    return matched.select(F.col("service").alias("table_name"), "id", "user_id")


def length_violations(users: DataFrame, limits: dict[str, int] = TEXT_LIMITS) -> DataFrame:
    """Stored text longer than its column's limit, counted in code points, from one scan."""
    values = F.array(*[
        F.struct(
            F.lit(column).alias("column_name"), F.col(column).alias("value"),
            F.char_length(column).alias("length"), F.lit(limit).alias("allowed"),
        )
        for column, limit in limits.items()
    ])
    too_long = F.filter(values, lambda v: v["length"] > v["allowed"])
    return users.select("user_id", "updated_at", F.inline(too_long)).drop("allowed").distinct()


def tariff_name_mismatches(tables: BillingTables) -> DataFrame:
    """Current subscribers whose plan name is not exactly a catalog name, with
    the catalog plan it equals after cleaning (NFC, spaces, case folding)."""
    plans = tables.tariffs.select("tariff_name")
    current = current_subscribers(tables.users, ("tariff",)).filter(F.col("tariff").isNotNull())
    bad = current.join(
        plans, current.tariff == plans.tariff_name, "left_anti"
    ).select("user_id", "tariff")
    catalog = (
        plans.select(cleaned("tariff_name").alias("_clean"), "tariff_name")
        .filter(F.col("_clean") != "")
        .groupBy("_clean")
        .agg(F.min("tariff_name").alias("matched_tariff"))
    )
    keyed = bad.withColumn("_clean", cleaned("tariff"))
    return keyed.join(catalog, "_clean", "left").select(
        "user_id", "tariff", "matched_tariff"
    )


def subscriber_date_conflicts(users: DataFrame) -> DataFrame:
    """Current records whose churn date is strictly before the registration date."""
    current = current_subscribers(users, ("reg_date", "churn_date"))
    return current.filter(F.col("churn_date") < F.col("reg_date")).select(
        "user_id",
        "reg_date",
        "churn_date",
        F.datediff("reg_date", "churn_date").alias("days_before"),
    )


def usage_outside_subscription(tables: BillingTables) -> DataFrame:
    """Dated usage of known subscribers before registration or after churn."""
    records = usage_records(tables).filter(
        F.col("usage_date").isNotNull() & F.col("user_id").isNotNull()
    )
    subs = current_subscribers(tables.users, ("reg_date", "churn_date")).select("user_id", "reg_date", "churn_date")
    joined = records.join(subs, "user_id", "inner")
    reason = F.when(F.col("usage_date") < F.col("reg_date"), F.lit("before_registration")).when(
        F.col("usage_date") > F.col("churn_date"), F.lit("after_churn")
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("service", "id", "user_id", "usage_date", "reg_date", "churn_date", "reason")
    )


def usage_dated_after_arrival(tables: BillingTables) -> DataFrame:
    """Records dated later than the calendar day of their first arrival."""
    records = usage_records(tables)
    arrived = F.to_date("loaded_at")
    return records.filter(F.col("usage_date") > arrived).select(
        "service",
        "id",
        "user_id",
        "usage_date",
        "loaded_at",
        F.datediff("usage_date", arrived).alias("days_ahead"),
    )


def unbilled_usage_reconciliation(tables: BillingTables) -> DataFrame:
    """Every usage record with the first status that applies: no_user,
    unknown_user, no_tariff, undated or billed; counted per service.

    Records are summed per (service, user, dated) first -- a map-side
    combine, so a hot subscriber is one row per task -- and only those sums
    meet the subscriber table.
    """
    records = usage_records(tables)
    quantity = F.coalesce(F.col("minutes"), F.col("mb"))
    per_user = records.groupBy(
        "service", "user_id", F.col("usage_date").isNotNull().alias("_dated")
    ).agg(
        F.count(F.lit(1)).alias("_records"),
        F.sum(quantity).alias("_qty"),
    )
    plans = tables.tariffs.select(F.col("tariff_name").alias("tariff"), F.lit(True).alias("_priced"))
    # One row per subscriber id ever extracted: the fold groups every version.
    current = current_subscribers(tables.users, ("tariff",)).select("user_id", "tariff")
    status_of = current.join(plans, "tariff", "left").select(
        "user_id", F.lit(True).alias("_known"), "_priced"
    )
    joined = per_user.join(status_of, "user_id", "left")
    status = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("_known").isNull(), "unknown_user")
        .when(F.col("_priced").isNull(), "no_tariff")
        .when(~F.col("_dated"), "undated")
        .otherwise("billed")
    )
    out = joined.groupBy("service", status.alias("status")).agg(
        F.sum("_records").alias("records"), F.sum("_qty").alias("_qty")
    )
    return out.select(
        "service",
        "status",
        "records",
        F.when(F.col("service") == "messages", F.col("records"))
        .otherwise(F.col("_qty"))
        .cast("decimal(38,2)")
        .alias("quantity"),
    )


def _first_deliveries_sql(service: str) -> str:
    cols = {
        "calls": "id, call_date AS usage_date, duration AS amount, user_id",
        "internet": "id, session_date AS usage_date, mb_used AS amount, user_id",
        "messages": "id, message_date AS usage_date, CAST(NULL AS DECIMAL(12,2)) AS amount, user_id",
    }[service]
    return (
        f"SELECT '{service}' AS service, {cols}, loaded_at FROM {service} "
        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1"
    )


USAGE_RECORDS_SQL = " UNION ALL ".join(f"({_first_deliveries_sql(s)})" for s in SERVICE_NAMES)

_CURRENT_USERS_SQL = (
    "SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1"
)


def _key_violations_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value,
       CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
GROUP BY {key}
HAVING {key} IS NULL OR sum(n) > 1
"""


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"({_key_violations_sql(t, k)})" for t, k in PRIMARY_KEYS.items()
)

FOREIGN_KEY_VIOLATIONS_SQL = f"""
SELECT service AS table_name, id, user_id FROM ({USAGE_RECORDS_SQL})
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
"""

LENGTH_VIOLATIONS_SQL = " UNION ".join(
    f"(SELECT user_id, updated_at, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS length "
    f"FROM users WHERE length({c}) > {n})"
    for c, n in TEXT_LIMITS.items()
)

SUBSCRIBER_DATE_CONFLICTS_SQL = f"""
SELECT user_id, reg_date, churn_date, CAST(reg_date - churn_date AS INTEGER) AS days_before
FROM ({_CURRENT_USERS_SQL}) WHERE churn_date < reg_date
"""

USAGE_OUTSIDE_SUBSCRIPTION_SQL = f"""
SELECT r.service, r.id, r.user_id, r.usage_date, u.reg_date, u.churn_date,
       CASE WHEN r.usage_date < u.reg_date THEN 'before_registration' ELSE 'after_churn' END AS reason
FROM ({USAGE_RECORDS_SQL}) r JOIN ({_CURRENT_USERS_SQL}) u ON r.user_id = u.user_id
WHERE r.usage_date IS NOT NULL AND (r.usage_date < u.reg_date OR r.usage_date > u.churn_date)
"""

USAGE_DATED_AFTER_ARRIVAL_SQL = f"""
SELECT service, id, user_id, usage_date, loaded_at,
       CAST(usage_date - CAST(loaded_at AS DATE) AS INTEGER) AS days_ahead
FROM ({USAGE_RECORDS_SQL}) WHERE usage_date > CAST(loaded_at AS DATE)
"""

UNBILLED_USAGE_RECONCILIATION_SQL = f"""
WITH r AS ({USAGE_RECORDS_SQL}),
cu AS ({_CURRENT_USERS_SQL}),
s AS (
  SELECT r.service, r.amount,
    CASE WHEN r.user_id IS NULL THEN 'no_user'
         WHEN r.user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
         WHEN NOT EXISTS (SELECT 1 FROM cu JOIN tariffs t ON t.tariff_name = cu.tariff
                          WHERE cu.user_id = r.user_id) THEN 'no_tariff'
         WHEN r.usage_date IS NULL THEN 'undated'
         ELSE 'billed' END AS status
  FROM r)
SELECT service, status, count(*) AS records,
       CAST(CASE WHEN service = 'messages' THEN count(*) ELSE sum(amount) END AS DECIMAL(38,2)) AS quantity
FROM s GROUP BY service, status
"""

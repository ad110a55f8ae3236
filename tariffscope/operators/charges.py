"""What single usage records add to a bill, and how bills change from month to month.

``itemised_charges`` rates every record: the charge of a service depends on the
running total of its month, so records are summed in the order of usage date and
id.  A gateway subscriber can hold a large share of all records, so a month with many
records is cut into stretches (a day's ids in ranges of fixed width) that are summed by
themselves; only the stretches' totals are summed across the month.  All other months are
summed whole.  Either way a record is shuffled twice: to tell its first delivery, and to
meet the records before it and its subscriber's plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.columns import ceil_long, excess, gb_excess, month_start
from tariffscope.operators.billing import (
    ALLOWANCE_COLUMNS,
    CURRENT_USERS_SQL,
    MONTHLY_BILLS_SQL,
    RATE_COLUMNS,
    priced_subscribers,
)
from tariffscope.operators.usage import (
    MONTHLY_USAGE_SQL,
    K,
    first_rows_sql,
    monthly_usage,
    usage_deliveries,
    usage_metric_columns,
    usage_records,
)
from tariffscope.sources.tables import BillingTables

# Width of a stretch's range of ids, in bits.  A month with more records than that is cut, so no sum runs over more.
STRETCH_BITS = 16
TERMS = {
    "calls": ("minutes_included", "rub_per_minute"),
    "internet": ("mb_per_month_included", "rub_per_gb"),
    "messages": ("messages_included", "rub_per_message"),
}


def service_charge(total: Column) -> Column:
    """Charge of a service for a running ``total`` of its usage, by ``allowance`` and ``rate``."""
    over = (
        F.when(F.col("service") == "internet", gb_excess(total, "allowance"))
        .otherwise(excess(ceil_long(total), "allowance").cast("decimal(22,2)"))
    )
    return (over * F.col("rate")).cast("decimal(38,4)")


def itemised_charges(tables: BillingTables) -> DataFrame:
    """What each usage record adds to its subscriber's bill; records that add nothing are left out.

    A bill's charges add up to its total cost less the monthly fee.
    """
    months = usage_deliveries(tables).groupBy("service", "user_id", month_start("usage_date").alias("dt_month"))
    # There is at most one long month for so many records, which keeps them few enough to broadcast.
    long = months.agg(F.count("*").alias("n")).where(F.col("n") > 2**STRETCH_BITS).select("service", *K, F.lit(True).alias("long"))
    stretch = F.shiftright("id", STRETCH_BITS)
    amount = F.when(F.col("service") == "messages", F.lit(1)).otherwise(F.coalesce("minutes", "mb", F.lit(0)))
    records = (
        usage_records(tables).where("id IS NOT NULL AND user_id IS NOT NULL AND dt_month IS NOT NULL")
        .join(F.broadcast(long), ["service", *K], "left")
        .select(
            "service", "id", *K, "usage_date", amount.cast("decimal(22,2)").alias("amount"),
            F.when(F.col("long"), F.concat_ws(" ", "usage_date", stretch)).otherwise("").alias("part"),
        )
    )
    totals = records.where("part <> ''").groupBy("service", *K, "part", "usage_date", stretch.alias("stretch")).agg(
        F.sum("amount").cast("decimal(22,2)").alias("total"),
        F.sum(F.greatest("amount", F.lit(0))).cast("decimal(22,2)").alias("most"),
    )
    earlier = Window.partitionBy("service", *K).orderBy("usage_date", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast("decimal(22,2)"))
    # A plan without one of its prices gives no bill.
    plans = priced_subscribers(tables, ()).dropna(subset=RATE_COLUMNS)
    terms = F.array(*[
        F.struct(F.lit(s).alias("service"), F.col(a).alias("allowance"), F.col(r).alias("rate")) for s, (a, r) in TERMS.items()
    ])
    plans = plans.select("user_id", "tariff", F.inline(terms))
    # Stretches that end below the allowance are left out.
    cut = totals.join(plans, ["user_id", "service"]).where(F.col("before") + F.col("most") > F.col("allowance"))
    whole = plans.select("*", F.lit("").alias("part"), F.lit(0).cast("decimal(22,2)").alias("before"))
    starts = whole.unionByName(cut.select(whole.columns))
    # Dealt out by the keys of the join, the records stay in place for their running sums and for the join.
    meet = ["user_id", "service", "part"]
    so_far = Window.partitionBy(*meet, "dt_month").orderBy("usage_date", "id").rowsBetween(Window.unboundedPreceding, 0)
    summed = records.repartition(*meet).withColumn("so_far", F.sum("amount").over(so_far))
    rated = summed.join(starts, meet).withColumn("after", (F.col("before") + F.col("so_far")).cast("decimal(22,2)"))
    charge = service_charge(F.col("after")) - service_charge((F.col("after") - F.col("amount")).cast("decimal(22,2)"))
    return rated.select(
        "service", "id", *K, "tariff", "usage_date", charge.cast("decimal(38,4)").alias("charge")
    ).where("charge <> 0")


BRIDGED = {"minutes": ("duration_over", "rub_per_minute"), "data": ("gb_traffic_over", "rub_per_gb"), "messages": ("sms_over", "rub_per_message")}


def monthly_revenue_bridge(bills: DataFrame) -> DataFrame:
    """Split each plan's change in revenue since the month before into parts that add up exactly.

    ``bills`` are bill details.  Every bill is counted in its own month and once more, as the
    earlier one, in the next; a single aggregation then brings a subscriber's two bills together.
    """
    money = "decimal(38,4)"
    billed = bills.where("dt_month IS NOT NULL AND total_cost IS NOT NULL").select(
        *K, "tariff", F.col("total_cost").alias("total"),
        *[(F.col(over) * F.col(rate)).cast(money).alias(part) for part, (over, rate) in BRIDGED.items()],
    )
    amounts = ["total", *BRIDGED]
    sides = F.array(
        F.struct(F.lit(True).alias("now"), F.col("dt_month").alias("month")),
        F.struct(F.lit(False).alias("now"), F.add_months("dt_month", 1).alias("month")),
    )
    both = billed.select("user_id", "tariff", *amounts, F.inline(sides)).groupBy("user_id", "tariff", "month").agg(
        *[F.max(F.when(F.col("now") == now, F.col(a))).alias(f"{a}_{now}") for now in (True, False) for a in amounts]
    )
    now, before = F.col("total_True"), F.col("total_False")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(money)
    change = lambda part: total(F.when(now.isNotNull() & before.isNotNull(), F.col(f"{part}_True") - F.col(f"{part}_False")))
    return (
        both.groupBy("tariff", F.col("month").alias("dt_month"))
        .agg(
            total(before).alias("opening_revenue"), total(F.when(before.isNull(), now)).alias("gained"),
            total(F.when(now.isNull(), before)).alias("lost"), *[change(part).alias(f"{part}_change") for part in BRIDGED],
            total(now).alias("closing_revenue"), F.count(now).alias("_bills"),
        )
        .where("_bills > 0").drop("_bills")
    )


def plan_change_corrections(tables: BillingTables) -> DataFrame:
    """Months billed on a plan the subscriber only took later, and their cost on the plan of that time.

    The plan of a month is that of the subscriber's latest version when the month ended, or of the
    first version if none is that old.
    """
    usage = monthly_usage(tables).where("user_id IS NOT NULL AND dt_month IS NOT NULL")
    versions = tables.users.select("user_id", "updated_at", F.col("tariff").alias("plan")).distinct()
    ended = F.col("updated_at") <= F.add_months("dt_month", 1).cast("timestamp_ntz")
    # Only subscribers who ever changed their plan can differ, so only they meet all their versions.
    named = F.struct("plan")
    changed = versions.groupBy("user_id").agg(F.min(named).alias("_a"), F.max(named).alias("_b")).where("_a <> _b").select("user_id")
    plans = (
        usage.join(versions.join(changed, "user_id", "left_semi"), "user_id").groupBy(*K, *[c for c in usage.columns if c not in K])
        .agg(
            F.when(F.count_if(ended) > 0, F.max_by("plan", F.when(ended, F.col("updated_at"))))
            .otherwise(F.min_by("plan", "updated_at")).alias("plan_then"),
            F.max_by("plan", "updated_at").alias("plan_now"),
        )
        .where(~F.col("plan_then").eqNullSafe(F.col("plan_now")))
    )
    priced = plans
    for when in ("then", "now"):
        terms = tables.tariffs.select(F.col("tariff_name").alias(f"plan_{when}"), F.struct(*ALLOWANCE_COLUMNS, *RATE_COLUMNS).alias(f"terms_{when}"))
        priced = priced.join(terms, f"plan_{when}", "left")
    cost = lambda when: cost_on(F.col(f"terms_{when}"))
    priced = priced.withColumn("billed_total", cost("now")).withColumn("correct_total", cost("then"))
    correction = (F.col("correct_total") - F.col("billed_total")).cast("decimal(38,4)")
    return priced.select(*K, "plan_then", "plan_now", "billed_total", "correct_total", correction.alias("correction"))


def cost_on(terms: Column) -> Column:
    """Total cost of a month's usage on a plan with ``terms``; null without a plan or one of its prices."""
    return (
        terms["rub_monthly_fee"].cast("decimal(12,0)")
        + excess("month_duration", terms["minutes_included"]).cast("bigint") * terms["rub_per_minute"]
        + gb_excess("month_mb_traffic", terms["mb_per_month_included"]) * terms["rub_per_gb"]
        + excess("month_sms", terms["messages_included"]).cast("bigint") * terms["rub_per_message"]
    ).cast("decimal(38,4)")


def monthly_invoices(tables: BillingTables, close_days: int = 5) -> DataFrame:
    """Each subscriber's invoices: a month's bill, and corrections for usage that arrived after its close.

    A record belongs to the first invoice, of its own month or a later one, that closes after it arrived.
    An invoice charges what the bill of its records and all earlier ones comes to, less what was charged before.
    """
    records = usage_records(tables).where("user_id IS NOT NULL AND dt_month IS NOT NULL")
    open_month = month_start(F.date_sub(F.col("loaded_at").cast("date"), close_days))
    records = records.withColumn("invoice_month", F.greatest("dt_month", open_month))
    service = F.col("service")
    parts = records.groupBy(*K, "invoice_month").agg(
        F.sum("minutes").alias("_minutes"), F.sum("mb").alias("_mb"), F.count_if(service == "calls").alias("_calls"),
        F.count_if(service == "internet").alias("_sessions"), F.count_if(service == "messages").alias("_sms"),
    )
    in_order = Window.partitionBy(*K).orderBy("invoice_month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    known = parts.select(
        *K, "invoice_month", ceil_long(F.sum("_minutes").over(so_far)).alias("_minutes"),
        F.sum("_mb").over(so_far).cast("decimal(22,2)").alias("_mb"),
        *[F.sum(c).over(so_far).alias(c) for c in ("_calls", "_sessions", "_sms")],
    ).select(*K, "invoice_month", *usage_metric_columns())
    priced = known.join(priced_subscribers(tables, ()), "user_id")
    priced = priced.withColumn("total", cost_on(F.struct(*ALLOWANCE_COLUMNS, *RATE_COLUMNS))).where("total IS NOT NULL")
    amount = F.col("total") - F.coalesce(F.lag("total").over(in_order), F.lit(0))
    return priced.select("user_id", "invoice_month", "dt_month", "tariff", amount.cast("decimal(38,4)").alias("amount")).where("amount <> 0")


def _excess_sql(over: str, total: str, allowance: str) -> str:
    """What lies above an allowance, data in gigabytes; an unknown allowance or total gives 0."""
    if over == "internet":
        return f"round(CAST(greatest({total} - {allowance}, 0) AS DECIMAL(24,2)) * 0.0009765625, 2)"
    return f"greatest(ceil({total}) - {allowance}, 0)"


_RECORDS_SQL = f"""
SELECT 'calls' AS service, id, user_id, call_date AS usage_date, duration AS minutes, NULL AS mb, loaded_at FROM ({first_rows_sql("calls")})
UNION ALL SELECT 'internet', id, user_id, session_date, NULL, mb_used, loaded_at FROM ({first_rows_sql("internet")})
UNION ALL SELECT 'messages', id, user_id, message_date, NULL, NULL, loaded_at FROM ({first_rows_sql("messages")})
"""

ITEMISED_CHARGES_SQL = f"""
WITH rated AS (
  SELECT r.*, CAST(date_trunc('month', usage_date) AS DATE) AS dt_month, t.*, u.tariff,
         sum(CASE service WHEN 'messages' THEN 1 ELSE coalesce(minutes, mb, 0) END)
           OVER (PARTITION BY service, user_id, date_trunc('month', usage_date) ORDER BY usage_date, id) AS total
  FROM ({_RECORDS_SQL}) r JOIN ({CURRENT_USERS_SQL}) u USING (user_id) JOIN tariffs t ON tariff_name = tariff
  WHERE usage_date IS NOT NULL AND rub_monthly_fee + rub_per_minute + rub_per_gb + rub_per_message IS NOT NULL),
running AS (
  SELECT *, CASE service WHEN 'calls' THEN {_excess_sql("calls", "total", "minutes_included")} * rub_per_minute
                         WHEN 'internet' THEN {_excess_sql("internet", "total", "mb_per_month_included")} * rub_per_gb
                         ELSE {_excess_sql("messages", "total", "messages_included")} * rub_per_message END AS due
  FROM rated)
SELECT service, id, user_id, dt_month, tariff, usage_date,
       CAST(due - coalesce(lag(due) OVER (PARTITION BY service, user_id, dt_month ORDER BY usage_date, id), 0) AS DECIMAL(38,4)) AS charge
FROM running QUALIFY charge <> 0
"""

MONTHLY_REVENUE_BRIDGE_SQL = f"""
WITH b AS (SELECT user_id, dt_month, tariff, total_cost, duration_over * rub_per_minute AS minutes,
                  gb_traffic_over * rub_per_gb AS data, sms_over * rub_per_message AS messages
           FROM ({MONTHLY_BILLS_SQL}) JOIN (SELECT * EXCLUDE rub_monthly_fee FROM tariffs) ON tariff_name = tariff
           WHERE dt_month IS NOT NULL AND total_cost IS NOT NULL),
pairs AS (SELECT coalesce(n.tariff, e.tariff) AS tariff, coalesce(n.dt_month, CAST(e.dt_month + INTERVAL 1 MONTH AS DATE)) AS dt_month, n, e
          FROM b n FULL JOIN b e ON n.user_id = e.user_id AND n.dt_month = e.dt_month + INTERVAL 1 MONTH)
SELECT tariff, dt_month, CAST(coalesce(sum(e.total_cost), 0) AS DECIMAL(38,4)) AS opening_revenue,
       CAST(coalesce(sum(n.total_cost) FILTER (e.user_id IS NULL), 0) AS DECIMAL(38,4)) AS gained,
       CAST(coalesce(sum(e.total_cost) FILTER (n.user_id IS NULL), 0) AS DECIMAL(38,4)) AS lost,
       CAST(coalesce(sum(n.minutes - e.minutes), 0) AS DECIMAL(38,4)) AS minutes_change,
       CAST(coalesce(sum(n.data - e.data), 0) AS DECIMAL(38,4)) AS data_change,
       CAST(coalesce(sum(n.messages - e.messages), 0) AS DECIMAL(38,4)) AS messages_change,
       CAST(coalesce(sum(n.total_cost), 0) AS DECIMAL(38,4)) AS closing_revenue
FROM pairs GROUP BY 1, 2 HAVING count(n.user_id) > 0
"""


def _cost_sql(terms: str) -> str:
    return f"""CAST({terms}.rub_monthly_fee + {_excess_sql("calls", "month_duration", f"{terms}.minutes_included")} * {terms}.rub_per_minute
       + {_excess_sql("internet", "month_mb_traffic", f"{terms}.mb_per_month_included")} * {terms}.rub_per_gb
       + {_excess_sql("messages", "month_sms", f"{terms}.messages_included")} * {terms}.rub_per_message AS DECIMAL(38,4))"""


PLAN_CHANGE_CORRECTIONS_SQL = f"""
WITH plans AS (
  SELECT m.user_id, dt_month, any_value(month_duration) AS month_duration, any_value(month_mb_traffic) AS month_mb_traffic,
         any_value(month_sms) AS month_sms, arg_max({{'plan': tariff}}, updated_at).plan AS plan_now,
         coalesce(arg_max({{'plan': tariff}}, updated_at) FILTER (updated_at <= dt_month + INTERVAL 1 MONTH),
                  arg_min({{'plan': tariff}}, updated_at)).plan AS plan_then
  FROM ({MONTHLY_USAGE_SQL}) m JOIN users USING (user_id) WHERE dt_month IS NOT NULL GROUP BY 1, 2)
SELECT user_id, dt_month, plan_then, plan_now, {_cost_sql("n")} AS billed_total, {_cost_sql("t")} AS correct_total,
       CAST(correct_total - billed_total AS DECIMAL(38,4)) AS correction
FROM plans LEFT JOIN tariffs t ON t.tariff_name = plan_then LEFT JOIN tariffs n ON n.tariff_name = plan_now
WHERE plan_then IS DISTINCT FROM plan_now
"""

MONTHLY_INVOICES_SQL = f"""
WITH r AS (SELECT *, CAST(date_trunc('month', usage_date) AS DATE) AS dt_month,
                  greatest(CAST(date_trunc('month', usage_date) AS DATE), CAST(date_trunc('month', loaded_at - INTERVAL 5 DAY) AS DATE)) AS invoice_month
           FROM ({_RECORDS_SQL}) WHERE user_id IS NOT NULL AND usage_date IS NOT NULL),
known AS (SELECT DISTINCT user_id, dt_month, invoice_month, sum(minutes) OVER w AS month_duration, sum(mb) OVER w AS month_mb_traffic,
                 count(*) FILTER (service = 'messages') OVER w AS month_sms
          FROM r WINDOW w AS (PARTITION BY user_id, dt_month ORDER BY invoice_month)),
due AS (SELECT k.*, tariff, {_cost_sql("t")} AS total
        FROM known k JOIN ({CURRENT_USERS_SQL}) USING (user_id) JOIN tariffs t ON tariff_name = tariff)
SELECT user_id, invoice_month, dt_month, tariff,
       CAST(total - coalesce(lag(total) OVER (PARTITION BY user_id, dt_month ORDER BY invoice_month), 0) AS DECIMAL(38,4)) AS amount
FROM due WHERE total IS NOT NULL QUALIFY amount <> 0
"""

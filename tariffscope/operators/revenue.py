"""Revenue analytics over the monthly bills.

Inputs are the bill rows of :func:`tariffscope.operators.billing.bill_details`
(bills plus the plan's terms and the subscriber's current attributes).

Plan shapes:

* Summaries are partial-then-final aggregations on small keys (plan, month).
* Pricing a bill on every plan of the price list broadcasts the list in
  blocks of bounded size, each one array-valued row; each bill walks that
  array with higher-order functions, so nothing is joined per plan.
* Percentiles are exact and distributed: an approximate quantile sketch per
  plan brackets each target rank, one pass counts the values below the
  bracket, and only the few values inside it are sorted.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.columns import exact_mean, excess, gb_excess
from tariffscope.operators.billing import (
    CURRENT_USERS_SQL,
    FIRST_CALLS_SQL,
    FIRST_MESSAGES_SQL,
    FIRST_SESSIONS_SQL,
    MONTHLY_BILLS_SQL,
    bill_cost,
    monthly_bills_sql,
    priced_subscribers,
)
from tariffscope.plans.sql import exact_mean_sql
from tariffscope.operators.usage import K, usage_metric_aggs, usage_metric_columns, usage_records
from tariffscope.sources.tables import BillingTables, current_subscribers

# Plans that are broadcast to the bills at a time.
PLANS_AT_A_TIME = 1_000

PLAN_FIELDS = [
    "tariff_name",
    "messages_included",
    "mb_per_month_included",
    "minutes_included",
    "rub_monthly_fee",
    "rub_per_gb",
    "rub_per_message",
    "rub_per_minute",
]


def over_flag() -> Column:
    """True when a bill exceeds any allowance."""
    return (F.col("duration_over") > 0) | (F.col("gb_traffic_over") > 0) | (F.col("sms_over") > 0)


def revenue_by_tariff_month(bills: DataFrame) -> DataFrame:
    """Per plan and month: bills, subscribers, fee, total and overage revenue."""
    agg = bills.groupBy("tariff", "dt_month").agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_distinct("user_id").alias("subscribers"),
        F.count_if(F.col("total_cost").isNull()).alias("null_cost_bills"),
        F.sum(F.col("rub_monthly_fee").cast("bigint")).alias("fee_revenue"),
        F.sum("total_cost").cast("decimal(38,4)").alias("total_revenue"),
        F.sum(F.col("total_cost") - F.col("rub_monthly_fee")).cast("decimal(38,4)").alias("overage_revenue"),
    )
    return agg.select(
        "tariff",
        "dt_month",
        "bills",
        "subscribers",
        "null_cost_bills",
        "fee_revenue",
        "total_revenue",
        "overage_revenue",
        exact_mean("total_revenue", F.col("bills") - F.col("null_cost_bills"), 4, 2).alias("avg_revenue_per_bill"),
    )


def revenue_rollup_city_tariff(bills: DataFrame) -> DataFrame:
    """Bills and revenue rolled up month, plan, city -> month, plan -> month -> all.

    ``bills`` carries ``city`` of the subscriber's current record.  ``level``
    is the number of rolled-up columns, so a null city in the data (level 0)
    is told apart from a rolled-up city (level 1 and up).
    """
    agg = bills.rollup("dt_month", "tariff", "city").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.count(F.lit(1)).alias("bills"),
        F.sum("total_cost").cast("decimal(38,4)").alias("total_revenue"),
    )
    return agg.select("level", "dt_month", "tariff", "city", "bills", "total_revenue")


def plan_blocks(tariffs: DataFrame, block: int) -> list[DataFrame]:
    """The price list dealt into blocks of about ``block`` plans.

    Each block is a single row that holds an array of plans, so its size is
    bounded and it can be broadcast, however long the whole list is.
    """
    blocks = max(1, -(-tariffs.count() // block))
    number = F.pmod(F.xxhash64("tariff_name"), F.lit(blocks))
    return [
        tariffs.where(number == i).agg(F.collect_list(F.struct(*PLAN_FIELDS)).alias("_plans")).withColumn("_one", F.lit(1))
        for i in range(blocks)
    ]


def with_plans(bills: DataFrame, plans: DataFrame) -> DataFrame:
    """Attach a block of the price list to every bill, to price it on each plan."""
    return bills.withColumn("_one", F.lit(1)).join(F.broadcast(plans), "_one").drop("_one")


def cost_on_plan(plan: Column) -> Column:
    """The bill's usage priced on ``plan`` with the billing rules."""
    return bill_cost(
        plan["rub_monthly_fee"],
        excess(F.col("month_duration"), plan["minutes_included"]).cast("bigint"),
        gb_excess(F.col("month_mb_traffic"), plan["mb_per_month_included"]),
        excess(F.col("month_sms"), plan["messages_included"]).cast("bigint"),
        plan["rub_per_minute"],
        plan["rub_per_gb"],
        plan["rub_per_message"],
    )


def plan_costs() -> Column:
    """Array of ``(cost, tariff_name)`` for every plan, for the current bill row."""
    return F.transform(
        F.col("_plans"),
        lambda p: F.struct(cost_on_plan(p).alias("cost"), p["tariff_name"].alias("name")),
    )


def best_tariff_per_subscriber_month(bills: DataFrame, tariffs: DataFrame, block: int = PLANS_AT_A_TIME) -> DataFrame:
    """For each bill, the plan with the lowest price for the same usage.

    The price list passes by in blocks, each bill keeping the best plan so far.
    """
    priced = bills
    for i, plans in enumerate(plan_blocks(tariffs, block)):
        best = F.array_min(F.filter(plan_costs(), lambda x: x["cost"].isNotNull()))
        if i:
            best = F.array_min(F.array("_best", best))
        priced = with_plans(priced, plans).withColumn("_best", best).drop("_plans")
    return priced.select(
        *K,
        "tariff",
        "total_cost",
        F.col("_best.name").alias("best_tariff"),
        F.col("_best.cost").cast("decimal(38,4)").alias("best_cost"),
        (F.col("total_cost") - F.col("_best.cost")).cast("decimal(38,4)").alias("saving"),
    )


def tariff_switch_savings(bills: DataFrame, tariffs: DataFrame, block: int = PLANS_AT_A_TIME) -> DataFrame:
    """For each subscriber, the plan cheapest over all their dated bills.

    The subscriber's current cost is summed beside the cost on each plan, so
    one chain of aggregations gives both.
    """
    dated = bills.filter(F.col("dt_month").isNotNull())
    priced = reduce(DataFrame.union, [
        with_plans(dated, plans).select("user_id", "tariff", "total_cost", F.explode_outer(plan_costs()).alias("_p"))
        for plans in plan_blocks(tariffs, block)
    ])

    def complete_sum(cost: str) -> Column:
        return F.when(F.count(cost) == F.count(F.lit(1)), F.sum(cost))

    per_plan = priced.groupBy("user_id", F.col("_p.name").alias("name")).agg(
        F.first("tariff").alias("tariff"),
        F.count(F.lit(1)).alias("months"),
        complete_sum("total_cost").alias("_current"),
        complete_sum("_p.cost").alias("_cost"),
    )
    best = per_plan.groupBy("user_id").agg(
        F.first("tariff").alias("tariff"),
        F.max("months").alias("months"),
        F.max("_current").cast("decimal(38,4)").alias("current_cost"),
        F.min(F.when(F.col("_cost").isNotNull(), F.struct("_cost", "name"))).alias("_best"),
    )
    return best.select(
        "user_id",
        "tariff",
        "months",
        "current_cost",
        F.col("_best.name").alias("best_tariff"),
        F.col("_best._cost").cast("decimal(38,4)").alias("best_cost"),
        (F.col("current_cost") - F.col("_best._cost")).cast("decimal(38,4)").alias("saving"),
    )


def _scaled(c: str, pct: float, places: int) -> Column:
    factor = F.lit((Decimal(100) + Decimal(str(pct))) / Decimal(100))
    return F.round(F.col(c) * factor, places)


def rebill_with_price_change(bills: DataFrame, rate_pct: float = 10, fee_pct: float = 0) -> DataFrame:
    """Revenue per plan if excess rates and fees changed by the given percentages.

    ``bills`` carries the plan's rates; each bill keeps its excess quantities.
    """
    new_cost = bill_cost(
        _scaled("rub_monthly_fee", fee_pct, 0),
        F.col("duration_over"),
        F.col("gb_traffic_over"),
        F.col("sms_over"),
        _scaled("rub_per_minute", rate_pct, 2),
        _scaled("rub_per_gb", rate_pct, 2),
        _scaled("rub_per_message", rate_pct, 2),
    )
    agg = bills.groupBy("tariff").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("total_cost").cast("decimal(38,4)").alias("current_revenue"),
        F.sum(new_cost).cast("decimal(38,4)").alias("new_revenue"),
    )
    return agg.withColumn(
        "delta", (F.col("new_revenue") - F.col("current_revenue")).cast("decimal(38,4)")
    )


def overage_streaks(bills: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` consecutive calendar months over an allowance.

    Gaps and islands: among a subscriber's over bills, ``month index - row
    number`` is constant along a run of consecutive months.  The window is
    per subscriber, whose bills are one per month, so no task grows with a
    heavy user.
    """
    over = bills.filter(F.col("dt_month").isNotNull() & over_flag())
    month_index = F.year("dt_month") * 12 + F.month("dt_month")
    w = Window.partitionBy("user_id").orderBy("dt_month")
    runs = over.withColumn("_run", month_index - F.row_number().over(w))
    agg = runs.groupBy("user_id", "_run").agg(
        F.first("tariff").alias("tariff"),
        F.min("dt_month").alias("start_month"),
        F.max("dt_month").alias("end_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.when(
            F.count("total_cost") == F.count(F.lit(1)),
            F.sum(F.col("total_cost") - F.col("rub_monthly_fee")),
        )
        .cast("decimal(38,4)")
        .alias("overage_revenue"),
    )
    return agg.filter(F.col("months") >= min_months).select(
        "user_id", "tariff", "start_month", "end_month", "months", "overage_revenue"
    )


def monthly_kpi_summary(bills: DataFrame, users: DataFrame) -> DataFrame:
    """One line per billed month with subscriber movements from current records."""
    per_month = (
        bills.filter(F.col("dt_month").isNotNull())
        .groupBy("dt_month")
        .agg(
            F.count_distinct("user_id").alias("billed_subscribers"),
            F.count(F.lit(1)).alias("bills"),
            F.count_if(over_flag()).alias("over_bills"),
            F.count_if(F.col("total_cost").isNull()).alias("null_cost_bills"),
            F.sum("total_cost").cast("decimal(38,4)").alias("total_revenue"),
            F.sum(F.col("total_cost") - F.col("rub_monthly_fee")).cast("decimal(38,4)").alias("overage_revenue"),
        )
    )
    current = current_subscribers(users, ("reg_date", "churn_date"))
    new = current.groupBy(F.trunc("reg_date", "month").alias("dt_month")).agg(
        F.count(F.lit(1)).alias("new_subscribers")
    )
    churned = current.groupBy(F.trunc("churn_date", "month").alias("dt_month")).agg(
        F.count(F.lit(1)).alias("churned_subscribers")
    )
    out = per_month.join(new, "dt_month", "left").join(churned, "dt_month", "left")
    return out.select(
        "dt_month",
        "billed_subscribers",
        "bills",
        "over_bills",
        "null_cost_bills",
        "total_revenue",
        "overage_revenue",
        F.coalesce("new_subscribers", F.lit(0)).cast("bigint").alias("new_subscribers"),
        F.coalesce("churned_subscribers", F.lit(0)).cast("bigint").alias("churned_subscribers"),
    )


def nearest_rank_percentiles(
    rows: DataFrame,
    group: str,
    value: str,
    percents: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``, distributed.

    The p-th percentile of n values is the ceil(p * n / 100)-th smallest.
    A quantile sketch of the given accuracy places each target rank within
    n / accuracy; its estimates at p -/+ 2 / accuracy therefore bracket the
    exact value.  One aggregation counts values below the lower bracket and
    only values inside the bracket (about 4 n / accuracy per group) are
    ranked exactly.  Returns ``group``, ``n`` and ``p<p>`` per percentile.
    """
    margin = 2.0 / accuracy
    fractions = []
    for p in percents:
        fractions += [max(0.0, p / 100 - margin), min(1.0, p / 100 + margin)]
    vals = rows.filter(F.col(value).isNotNull()).select(group, value)
    bounds = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, fractions, accuracy).alias("_b"),
    )
    # One row per group; adaptive execution broadcasts it once its measured
    # size is under the threshold, and shuffles it otherwise.
    with_bounds = vals.join(bounds, group)
    lo = {p: F.col("_b")[2 * i] for i, p in enumerate(percents)}
    hi = {p: F.col("_b")[2 * i + 1] for i, p in enumerate(percents)}
    below = with_bounds.groupBy(group).agg(
        *[F.count_if(F.col(value) < lo[p]).alias(f"_below{p}") for p in percents]
    )
    band = with_bounds.select(
        group,
        value,
        F.explode(
            F.filter(
                F.array(*[F.lit(p) for p in percents]),
                lambda q: F.coalesce(
                    *[F.when(q == p, (F.col(value) >= lo[p]) & (F.col(value) <= hi[p])) for p in percents]
                ),
            )
        ).alias("_p"),
    )
    ranked = band.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(group, "_p").orderBy(value))
    )
    targets = bounds.select(group, "n").join(below, group)
    rank_of = {p: F.expr(f"(n * {p} + 99) div 100") for p in percents}
    picked = ranked.join(targets, group).filter(
        F.coalesce(*[F.when(F.col("_p") == p, F.col(f"_below{p}") + F.col("_rn") == rank_of[p]) for p in percents])
    )
    wide = picked.groupBy(group).pivot("_p", list(percents)).agg(F.first(value))
    out = targets.select(group, "n").join(wide, group, "left")
    return out.select(group, "n", *[F.col(str(p)).alias(f"p{p}") for p in percents])


def usage_percentiles_by_tariff(bills: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of monthly MB per plan."""
    rows = bills.filter(F.col("dt_month").isNotNull())
    pct = nearest_rank_percentiles(rows, "tariff", "month_mb_traffic")
    return pct.select(
        "tariff",
        F.col("n").alias("bills"),
        *[F.col(f"p{p}").cast("decimal(22,2)").alias(f"p{p}_mb") for p in (50, 90, 99)],
    )


def approx_data_quantiles_by_tariff(bills: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Sketch estimates of the median, 90th and 99th percentile of monthly MB
    per plan; rank error at most n / ``accuracy`` (0.1% by default)."""
    rows = bills.filter(F.col("dt_month").isNotNull() & F.col("month_mb_traffic").isNotNull())
    agg = rows.groupBy("tariff").agg(
        F.count(F.lit(1)).alias("bills"),
        F.percentile_approx("month_mb_traffic", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "tariff",
        "bills",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50_mb", "p90_mb", "p99_mb"])],
    )


def on_time(close_days: int) -> Column:
    """A record is on time when it first arrived before the month's close
    (``close_days`` days into the next month); undated records are on time."""
    close = F.date_add(F.add_months(F.col("dt_month"), 1), close_days).cast("timestamp_ntz")
    return F.col("dt_month").isNull() | (F.col("loaded_at") < close)


def _total_cost(suffix: str) -> Column:
    return bill_cost(
        F.col("rub_monthly_fee"),
        excess(F.col(f"month_duration{suffix}"), F.col("minutes_included")).cast("bigint"),
        gb_excess(F.col(f"month_mb_traffic{suffix}"), F.col("mb_per_month_included")),
        excess(F.col(f"month_sms{suffix}"), F.col("messages_included")).cast("bigint"),
        F.col("rub_per_minute"),
        F.col("rub_per_gb"),
        F.col("rub_per_message"),
    )


def late_usage_adjustments(tables: BillingTables, close_days: int = 5) -> DataFrame:
    """Bills that change because usage arrived after the month was closed.

    The billed (on-time only) and final (all records) usage are computed in
    the same aggregation, so each record is read and shuffled once.
    """
    records = usage_records(tables)
    usage = records.groupBy(*K).agg(*usage_metric_aggs(), *usage_metric_aggs(on_time(close_days), "_b"))
    usage = usage.select(*K, *usage_metric_columns(), *usage_metric_columns("_b"), "_records_b")
    priced = priced_subscribers(tables, ())
    joined = usage.join(priced, "user_id", "inner")
    final_total = _total_cost("")
    billed_total = F.when(F.col("_records_b") > 0, _total_cost("_b"))
    out = joined.select(
        *K,
        (F.col("_records_b") > 0).alias("_billed"),
        billed_total.alias("billed_total"),
        final_total.alias("final_total"),
    )
    changed = out.filter(~F.col("_billed") | ~F.col("billed_total").eqNullSafe(F.col("final_total")))
    return changed.select(
        *K,
        "billed_total",
        "final_total",
        (F.col("final_total") - F.when(F.col("_billed"), F.col("billed_total")).otherwise(F.lit(0)))
        .cast("decimal(38,4)")
        .alias("adjustment"),
    )


BILLS_WITH_SUBSCRIBER_SQL = f"""
SELECT b.*, cu.city, cu.churn_date, cu.reg_date
FROM ({MONTHLY_BILLS_SQL}) b JOIN ({CURRENT_USERS_SQL}) cu ON b.user_id = cu.user_id
"""

REVENUE_BY_TARIFF_MONTH_SQL = f"""
SELECT tariff, dt_month, count(*) AS bills, count(DISTINCT user_id) AS subscribers,
       count(*) FILTER (WHERE total_cost IS NULL) AS null_cost_bills,
       CAST(sum(rub_monthly_fee) AS BIGINT) AS fee_revenue,
       CAST(sum(total_cost) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(total_cost - rub_monthly_fee) AS DECIMAL(38,4)) AS overage_revenue,
       {exact_mean_sql("sum(total_cost)", "count(total_cost)", 4, 2)} AS avg_revenue_per_bill
FROM ({MONTHLY_BILLS_SQL}) GROUP BY tariff, dt_month
"""

REVENUE_ROLLUP_CITY_TARIFF_SQL = f"""
SELECT CAST(bit_count(CAST(GROUPING(dt_month, tariff, city) AS INTEGER)) AS INTEGER) AS level,
       dt_month, tariff, city, count(*) AS bills, CAST(sum(total_cost) AS DECIMAL(38,4)) AS total_revenue
FROM ({BILLS_WITH_SUBSCRIBER_SQL}) GROUP BY ROLLUP (dt_month, tariff, city)
"""


def _cost_on_plan_sql(b: str, t: str) -> str:
    return f"""CAST({t}.rub_monthly_fee
  + (CASE WHEN {b}.month_duration > {t}.minutes_included
          THEN {b}.month_duration - {t}.minutes_included ELSE 0 END) * {t}.rub_per_minute
  + (CASE WHEN {b}.month_mb_traffic > {t}.mb_per_month_included
          THEN round(CAST({b}.month_mb_traffic - {t}.mb_per_month_included AS DECIMAL(24,2)) * 0.0009765625, 2)
          ELSE 0 END) * {t}.rub_per_gb
  + (CASE WHEN {b}.month_sms > {t}.messages_included
          THEN {b}.month_sms - {t}.messages_included ELSE 0 END) * {t}.rub_per_message AS DECIMAL(38,4))"""


BEST_TARIFF_PER_SUBSCRIBER_MONTH_SQL = f"""
WITH b AS ({MONTHLY_BILLS_SQL}),
c AS (SELECT b.user_id, b.dt_month, t.tariff_name, {_cost_on_plan_sql("b", "t")} AS cost
      FROM b, tariffs t),
best AS (SELECT * FROM c WHERE cost IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY user_id, dt_month ORDER BY cost, tariff_name) = 1)
SELECT b.user_id, b.dt_month, b.tariff, b.total_cost, best.tariff_name AS best_tariff,
       best.cost AS best_cost, CAST(b.total_cost - best.cost AS DECIMAL(38,4)) AS saving
FROM b LEFT JOIN best ON b.user_id = best.user_id AND b.dt_month IS NOT DISTINCT FROM best.dt_month
"""

TARIFF_SWITCH_SAVINGS_SQL = f"""
WITH b AS (SELECT * FROM ({MONTHLY_BILLS_SQL}) WHERE dt_month IS NOT NULL),
cur AS (SELECT user_id, any_value(tariff) AS tariff, count(*) AS months,
               CAST(CASE WHEN count(total_cost) = count(*) THEN sum(total_cost) END AS DECIMAL(38,4)) AS current_cost
        FROM b GROUP BY user_id),
c AS (SELECT b.user_id, t.tariff_name, {_cost_on_plan_sql("b", "t")} AS cost FROM b, tariffs t),
p AS (SELECT user_id, tariff_name, CASE WHEN count(cost) = count(*) THEN sum(cost) END AS cost
      FROM c GROUP BY user_id, tariff_name),
best AS (SELECT * FROM p WHERE cost IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY cost, tariff_name) = 1)
SELECT cur.user_id, cur.tariff, cur.months, cur.current_cost, best.tariff_name AS best_tariff,
       CAST(best.cost AS DECIMAL(38,4)) AS best_cost,
       CAST(cur.current_cost - best.cost AS DECIMAL(38,4)) AS saving
FROM cur LEFT JOIN best ON cur.user_id = best.user_id
"""

REBILL_WITH_PRICE_CHANGE_SQL = f"""
WITH b AS (SELECT b.*, t.rub_per_minute, t.rub_per_gb, t.rub_per_message
           FROM ({MONTHLY_BILLS_SQL}) b JOIN tariffs t ON t.tariff_name = b.tariff)
SELECT tariff, count(*) AS bills,
       CAST(sum(total_cost) AS DECIMAL(38,4)) AS current_revenue,
       CAST(sum(CAST(round(rub_monthly_fee * 1.00, 0)
                + duration_over * round(rub_per_minute * 1.10, 2)
                + gb_traffic_over * round(rub_per_gb * 1.10, 2)
                + sms_over * round(rub_per_message * 1.10, 2) AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS new_revenue,
       CAST(CAST(sum(CAST(round(rub_monthly_fee * 1.00, 0)
                + duration_over * round(rub_per_minute * 1.10, 2)
                + gb_traffic_over * round(rub_per_gb * 1.10, 2)
                + sms_over * round(rub_per_message * 1.10, 2) AS DECIMAL(38,4))) AS DECIMAL(38,4))
            - CAST(sum(total_cost) AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS delta
FROM b GROUP BY tariff
"""

_OVER_SQL = "(duration_over > 0 OR gb_traffic_over > 0 OR sms_over > 0)"

OVERAGE_STREAKS_SQL = f"""
WITH o AS (SELECT *, (year(dt_month) * 12 + month(dt_month))
                     - row_number() OVER (PARTITION BY user_id ORDER BY dt_month) AS run
           FROM ({MONTHLY_BILLS_SQL}) WHERE dt_month IS NOT NULL AND {_OVER_SQL})
SELECT user_id, any_value(tariff) AS tariff, min(dt_month) AS start_month, max(dt_month) AS end_month,
       CAST(count(*) AS INTEGER) AS months,
       CAST(CASE WHEN count(total_cost) = count(*) THEN sum(total_cost - rub_monthly_fee) END
            AS DECIMAL(38,4)) AS overage_revenue
FROM o GROUP BY user_id, run HAVING count(*) >= 3
"""

MONTHLY_KPI_SUMMARY_SQL = f"""
WITH b AS (SELECT * FROM ({MONTHLY_BILLS_SQL}) WHERE dt_month IS NOT NULL),
cu AS ({CURRENT_USERS_SQL}),
m AS (SELECT dt_month, count(DISTINCT user_id) AS billed_subscribers, count(*) AS bills,
             count(*) FILTER (WHERE {_OVER_SQL}) AS over_bills,
             count(*) FILTER (WHERE total_cost IS NULL) AS null_cost_bills,
             CAST(sum(total_cost) AS DECIMAL(38,4)) AS total_revenue,
             CAST(sum(total_cost - rub_monthly_fee) AS DECIMAL(38,4)) AS overage_revenue
      FROM b GROUP BY dt_month)
SELECT m.*,
  (SELECT count(*) FROM cu WHERE CAST(date_trunc('month', reg_date) AS DATE) = m.dt_month) AS new_subscribers,
  (SELECT count(*) FROM cu WHERE CAST(date_trunc('month', churn_date) AS DATE) = m.dt_month) AS churned_subscribers
FROM m
"""


def _nearest_rank_sql(p: int) -> str:
    return f"CAST(list_sort(list(month_mb_traffic))[({p} * count(*) + 99) // 100] AS DECIMAL(22,2)) AS p{p}_mb"


USAGE_PERCENTILES_BY_TARIFF_SQL = f"""
SELECT tariff, count(*) AS bills, {_nearest_rank_sql(50)}, {_nearest_rank_sql(90)}, {_nearest_rank_sql(99)}
FROM ({MONTHLY_BILLS_SQL}) WHERE dt_month IS NOT NULL AND month_mb_traffic IS NOT NULL
GROUP BY tariff
"""


def _on_time_sql(table: str, first: str, date_col: str, close_days: int = 5) -> str:
    close = f"CAST(date_trunc('month', {date_col}) AS DATE) + INTERVAL 1 MONTH + INTERVAL {close_days} DAY"
    return f"SELECT * FROM ({first}) WHERE {date_col} IS NULL OR loaded_at < {close}"


LATE_USAGE_ADJUSTMENTS_SQL = f"""
WITH f AS ({MONTHLY_BILLS_SQL}),
o AS ({monthly_bills_sql(_on_time_sql("calls", FIRST_CALLS_SQL, "call_date"),
                         _on_time_sql("internet", FIRST_SESSIONS_SQL, "session_date"),
                         _on_time_sql("messages", FIRST_MESSAGES_SQL, "message_date"))})
SELECT f.user_id, f.dt_month, o.total_cost AS billed_total, f.total_cost AS final_total,
       CAST(f.total_cost - CASE WHEN o.user_id IS NULL THEN 0 ELSE o.total_cost END AS DECIMAL(38,4)) AS adjustment
FROM f LEFT JOIN o ON f.user_id = o.user_id AND f.dt_month IS NOT DISTINCT FROM o.dt_month
WHERE o.user_id IS NULL OR o.total_cost IS DISTINCT FROM f.total_cost
"""

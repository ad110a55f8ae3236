"""The analysis reports: extract checks, bill summaries and peer comparisons.

Peer means (a plan's or a month's mean) are computed as an aggregate and
joined back on the group key instead of a window partitioned by month: a
window over a month would pull all of that month's rows into one task, while
the aggregate is pre-summed map-side and its result (one row per plan and
month) is tiny, so adaptive execution broadcasts it at run time.  Month keys
are matched null-safely, because the reports treat the null month as one
group.  Means are exact (integer arithmetic on the sum and count) and rounded
half away from zero once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.columns import exact_mean
from tariffscope.sources.tables import current_subscribers

K = ["user_id", "dt_month"]


def subscriber_preview(users: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` stored subscriber rows by ``user_id``, then ``updated_at``."""
    return users.orderBy(F.col("user_id").asc_nulls_last(), F.col("updated_at").asc_nulls_last()).limit(n)


def subscribers_missing_fields(users: DataFrame) -> DataFrame:
    """Stored rows with a null ``churn_date`` or a null ``last_name``."""
    return users.filter(F.col("churn_date").isNull() | F.col("last_name").isNull())


def active_subscriber_ratio(users: DataFrame) -> DataFrame:
    """Share of subscribers (current record each) with no churn date, 0 to 1."""
    current = current_subscribers(users, ("churn_date",))
    return current.agg(
        F.try_divide(
            F.count_if(F.col("churn_date").isNull()).cast("double"),
            F.count(F.lit(1)).cast("double"),
        ).alias("active_clients_ratio")
    )


def multi_tariff_subscribers(users: DataFrame) -> DataFrame:
    """Active rows counted per subscriber; subscribers with more than one tariff row."""
    return (
        users.filter(F.col("churn_date").isNull())
        .groupBy("user_id")
        .agg(F.count("tariff").alias("tariff_count"))
        .filter(F.col("tariff_count") > 1)
    )


def invalid_calls(calls: DataFrame, match: str = "any") -> DataFrame:
    """Calls with a zero duration, a null date or a null duration.

    ``match='all'`` requires the three at once, as the strict form of the check
    does, and so never returns a row.
    """
    tests = [F.col("duration") == 0, F.col("call_date").isNull(), F.col("duration").isNull()]
    if match == "any":
        cond = tests[0] | tests[1] | tests[2]
    elif match == "all":
        cond = tests[0] & tests[1] & tests[2]
    else:
        raise ValueError("match must be 'any' or 'all'")
    return calls.filter(F.coalesce(cond, F.lit(False)))


def call_duration_range(calls: DataFrame) -> DataFrame:
    """Shortest and longest non-null duration (repeats cannot change them)."""
    return calls.agg(F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"))


def tariff_overspend_summary(bills: DataFrame) -> DataFrame:
    """Per plan, over active subscribers' bills above the fee: distinct
    subscribers, mean bill and mean excess charge (exact, 2 places).

    ``bills`` must carry ``churn_date`` of the current record.  The distinct
    count is done as two plain aggregations (per subscriber, then per plan)
    instead of a distinct aggregate, so both levels combine map-side.
    """
    kept = bills.filter(F.col("churn_date").isNull() & (F.col("total_cost") > F.col("rub_monthly_fee")))
    per_user = kept.groupBy("tariff", "user_id").agg(
        F.sum("total_cost").alias("_cost"),
        F.sum(F.col("total_cost") - F.col("rub_monthly_fee")).alias("_over"),
        F.count(F.lit(1)).alias("_n"),
    )
    per_plan = per_user.groupBy("tariff").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("_cost").alias("_cost"),
        F.sum("_over").alias("_over"),
        F.sum("_n").alias("_n"),
    )
    return per_plan.select(
        "tariff",
        "total_users",
        exact_mean("_cost", "_n", 4, 2).alias("avg_total_cost"),
        exact_mean("_over", "_n", 4, 2).alias("avg_overcost"),
    )


def group_means(rows: DataFrame, value: str, keys: list[str], scale_in: int, scale_out: int, mean_name: str) -> DataFrame:
    """The exact mean of ``value`` per group of ``keys`` (null keys forming groups)."""
    return rows.groupBy(*keys).agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_cnt")
    ).select(*[F.col(k).alias(f"_g_{k}") for k in keys], exact_mean("_sum", "_cnt", scale_in, scale_out).alias(mean_name))


def with_group_mean(
    rows: DataFrame,
    means: DataFrame,
    value: str,
    keys: list[str],
    scale_out: int,
    mean_name: str,
    deviation_name: str,
) -> DataFrame:
    """Attach the mean of each row's group, from :func:`group_means`, and the
    deviation ``value - mean``.

    The means are joined back null-safely.  When they are a written table, Spark
    knows their size beforehand and broadcasts them if small, so ``rows`` stay where they are.
    """
    cond: Column | None = None
    for k in keys:
        c = rows[k].eqNullSafe(means[f"_g_{k}"])
        cond = c if cond is None else cond & c
    joined = rows.join(means, cond, "left").drop(*[f"_g_{k}" for k in keys])
    dev_type = f"decimal(38,{scale_out})"
    return joined.withColumn(
        deviation_name, (F.col(value).cast(dev_type) - F.col(mean_name)).cast(dev_type)
    )


def bill_means(bills: DataFrame) -> DataFrame:
    """The mean bill per plan and month (6 places)."""
    return group_means(bills, "total_cost", ["tariff", "dt_month"], 4, 6, "avg_cost_by_tariff_month")


def bill_vs_tariff_average(bills: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Each bill against the mean bill of its plan and month, from
    :func:`bill_means` (taken from ``bills`` when not given)."""
    rows = bills.select(*K, "tariff", "total_cost")
    return with_group_mean(
        rows, bill_means(rows) if means is None else means, "total_cost", ["tariff", "dt_month"], 6,
        "avg_cost_by_tariff_month", "deviation_from_avg",
    )


def month_means(monthly: DataFrame, value: str, scale_in: int, mean_name: str) -> DataFrame:
    """The mean of a monthly per-subscriber metric in each month (2 places)."""
    return group_means(monthly, value, ["dt_month"], scale_in, 2, mean_name)


def month_average_report(monthly: DataFrame, means: DataFrame, value: str, mean_name: str) -> DataFrame:
    """Rows of a monthly per-subscriber metric with the month's mean, from
    :func:`month_means`, and the deviation from it."""
    out = with_group_mean(monthly, means, value, ["dt_month"], 2, mean_name, "deviation")
    return out.select(*K, value, mean_name, "deviation")


def usage_trend(monthly: DataFrame, value: str, partition: list[str], mean_name: str,
                change_name: str, scale_in: int) -> DataFrame:
    """Two-row moving mean and change since the previous observed month.

    Rows are ordered by ``dt_month`` (null month last) within ``partition``.
    Monthly totals have one row per subscriber-month, so a heavy subscriber
    contributes only one row per month to its window partition.
    """
    w = Window.partitionBy(*partition).orderBy(F.col("dt_month").asc_nulls_last())
    prev = F.lag(value).over(w)
    cur = F.col(value)
    total = F.coalesce(cur.cast("decimal(38,2)"), F.lit(0)) + F.coalesce(prev.cast("decimal(38,2)"), F.lit(0))
    cnt = cur.isNotNull().cast("int") + prev.isNotNull().cast("int")
    return monthly.select(
        *monthly.columns,
        exact_mean(total, cnt, scale_in, 2).alias(mean_name),
        (cur - prev).cast("decimal(23,2)").alias(change_name),
    )


def data_usage_trend(monthly_mb: DataFrame) -> DataFrame:
    """Monthly MB per subscriber with two-month moving mean and change."""
    return usage_trend(monthly_mb, "month_mb_traffic", ["user_id"], "rolling_avg", "traffic_change", 2)

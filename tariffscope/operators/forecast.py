"""Forecast each subscriber's data use in the target month from earlier months.

The forecast for a subscriber is the equal-weight mean of three statistics of
its observed training months: the mean of the last three (follows a change
of level), and the mean and the median of all of them (damp the noise of a
single heavy or light month).  Monthly data use is noisy and heavy-tailed,
so any one statistic is beaten by the others on some months; averaging them
cancels part of their errors, and on held-out months (each forecast only
from the months before it) the combination is more accurate in mean absolute
error than the last value or the last-three mean, and steadier than any
single statistic.  It has no fitted parameters, so the target month cannot
leak into it and the same input always gives the same forecast.

Plan shape: the statistics are window frames over a subscriber's monthly
rows (at most one row per month, so a window partition is a dozen rows
however busy the subscriber), computed in one pass for every origin month,
which also lets the same code score the method on held-out training months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATS = ["last_mb", "mean3_mb", "mean_mb", "median_mb"]


def origin_rows(monthly: DataFrame, first_month: dt.date, target_month: dt.date) -> DataFrame:
    """One row per (user, origin month) with the statistics of the user's
    observed months before it, and the value at the origin (null for the
    target month).

    Origins are every observed training month and the target month; training
    months are ``first_month`` up to the month before ``target_month``.
    """
    train = monthly.filter(
        (F.col("dt_month") >= F.lit(first_month)) & (F.col("dt_month") < F.lit(target_month))
        & F.col("month_mb_traffic").isNotNull()
    ).select("user_id", "dt_month", F.col("month_mb_traffic").cast("double").alias("mb"))
    target = train.select("user_id").distinct().select(
        "user_id", F.lit(target_month).alias("dt_month"), F.lit(None).cast("double").alias("mb")
    )
    rows = train.unionByName(target)
    by_user = Window.partitionBy("user_id").orderBy("dt_month")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    last3 = by_user.rowsBetween(-3, -1)
    with_history = rows.select(
        "user_id",
        "dt_month",
        F.col("mb").alias("value_mb"),
        F.lag("mb", 1).over(by_user).alias("last_mb"),
        F.avg("mb").over(last3).alias("mean3_mb"),
        F.avg("mb").over(before).alias("mean_mb"),
        # At most one value per earlier month, so the list stays short.
        F.sort_array(F.collect_list("mb").over(before)).alias("_history"),
    ).filter(F.size("_history") > 0)
    n = F.size("_history")
    lower = F.element_at("_history", F.floor((n - 1) / 2).cast("int") + 1)
    upper = F.element_at("_history", F.floor(n / 2).cast("int") + 1)
    return with_history.select(
        "user_id", "dt_month", "value_mb", "last_mb", "mean3_mb", "mean_mb",
        ((lower + upper) / 2).alias("median_mb"),
        n.cast("double").alias("n_months"),
    )


def combined_forecast() -> Column:
    """Equal-weight mean of the last-three mean, the mean and the median."""
    return (F.col("mean3_mb") + F.col("mean_mb") + F.col("median_mb")) / 3


def mean_absolute_error(rows: DataFrame, forecast: Column) -> float:
    """Mean absolute error of ``forecast`` (floored at 0) against ``value_mb``."""
    return rows.select(F.avg(F.abs(F.greatest(F.lit(0.0), forecast) - F.col("value_mb")))).first()[0]


def forecast_data_use(monthly: DataFrame, first_month: dt.date, target_month: dt.date) -> DataFrame:
    """user_id and forecast_mb for ``target_month`` for every subscriber with
    a non-null training month (``first_month`` up to the month before)."""
    origins = origin_rows(monthly, first_month, target_month)
    target = origins.filter(F.col("dt_month") == F.lit(target_month))
    return target.select("user_id", F.greatest(F.lit(0.0), combined_forecast()).cast("double").alias("forecast_mb"))

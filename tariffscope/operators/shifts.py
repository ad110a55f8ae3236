"""Days on which a city's share of a service's traffic moved to a lasting new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.text import cleaned
from tariffscope.operators.usage import usage_records
from tariffscope.sources.tables import BillingTables, current_subscribers


def daily_city_shares(tables: BillingTables, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """``service``, ``city``, ``day`` and the city's ``share`` of the service's records of that day.

    Records are counted per subscriber and day before they meet the subscriber's city, so the
    busiest subscriber brings one row a day.  Spellings of a city are merged once they are counted.
    """
    records = usage_records(tables).where(F.col("usage_date").between(F.lit(from_day), F.lit(to_day)))
    per_user = records.groupBy("service", "user_id", F.col("usage_date").alias("day")).count()
    cities = current_subscribers(tables.users, ("city",)).where("city IS NOT NULL").select("user_id", "city")
    spelled = per_user.join(cities, "user_id").groupBy("service", "city", "day").agg(F.sum("count").alias("records"))
    counts = spelled.groupBy("service", cleaned("city").alias("city"), "day").agg(F.sum("records").alias("records"))
    totals = counts.groupBy("service", "day").agg(F.sum("records").alias("total"))
    return counts.join(totals, ["service", "day"]).select("service", "city", "day", (F.col("records") / F.col("total")).alias("share"))


def level_starts(series: np.ndarray) -> list[int]:
    """Where new levels of ``series`` start, by the least squared distance plus a price for each start.

    The price is 3 ln(n) times the noise, half the mean squared change from one value to the next.
    The best cut of each beginning of the series is found from those of all shorter ones, so the result is
    exact.  Of equally good cuts the one with fewer levels holds.
    """
    n = len(series)
    noise = np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0.0
    if noise == 0:
        return []
    # In units of the noise, around zero, so that rounding can't matter beside the price.
    values = (series - series.mean()) / np.sqrt(noise)
    price = 3 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    best, levels, cut = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = -price  # the first level is free
    for end in range(1, n + 1):
        start = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        cost = best[:end] + within + price
        equal = np.flatnonzero(cost <= cost.min() + 1e-9)
        cut[end] = equal[np.argmin(levels[equal])]
        best[end], levels[end] = cost[cut[end]], levels[cut[end]] + 1
    starts, end = [], cut[n]
    while end > 0:
        starts.append(int(end))
        end = cut[end]
    return starts[::-1]


def traffic_shifts(shares: DataFrame, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """The first day of each new level, with the mean share before and after it.

    Each service and city is one series with a value for each day, 0 where ``shares`` has none; its size is
    the number of days, however much traffic there is.
    """
    n = (to_day - from_day).days + 1

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(n)
        series[rows["offset"]] = rows["share"]
        starts = level_starts(series)
        means = [part.mean() for part in np.split(series, starts)]
        return pd.DataFrame({
            "service": rows["service"].iloc[0],
            "city": rows["city"].iloc[0],
            "shift_date": pd.Series([from_day + dt.timedelta(s) for s in starts], dtype=object),
            "share_before": means[:-1],
            "share_after": means[1:],
        })

    placed = shares.withColumn("offset", F.datediff("day", F.lit(from_day)))
    return placed.groupBy("service", "city").applyInPandas(
        shifts, "service string, city string, shift_date date, share_before double, share_after double"
    )

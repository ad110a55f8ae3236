"""Approximate and heavy-hitter summaries of the usage feeds.

Distinct counts use Spark's HyperLogLog++ aggregate, whose state is a fixed
few kilobytes per group and merges map-side, so a day's estimate never
gathers its subscribers.  Heavy hitters are found from exact per-sender
counts: the (month, sender) totals are combined map-side, so even a sender
with a tenth of all traffic is one row per task before the shuffle, and the
result carries exact counts (well inside any stated error).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.sources.schemas import SERVICES
from tariffscope.sources.tables import BillingTables, first_deliveries


def approx_daily_active_subscribers(tables: BillingTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subscribers with any usage per day (HLL++, relative
    standard deviation ``rsd``).  Every dated day with a record appears."""
    parts = [
        tables.feed(service).select(F.col(date_col).alias("usage_date"), "user_id")
        for service, (date_col, _) in SERVICES.items()
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        union.filter(F.col("usage_date").isNotNull())
        .groupBy("usage_date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_subscribers_est"))
    )


# Sketches of 2**14 registers: a standard error of 0.8 % in 16 KB a day, whatever the number of subscribers.
SKETCH_BITS = 14


def daily_subscriber_sketches(tables: BillingTables) -> DataFrame:
    """One sketch (``subscribers``) of the distinct subscribers with any usage for each ``usage_date``."""
    parts = [tables.feed(service).select(F.col(date_col).alias("usage_date"), "user_id") for service, (date_col, _) in SERVICES.items()]
    used = parts[0].unionByName(parts[1]).unionByName(parts[2]).where("usage_date IS NOT NULL AND user_id IS NOT NULL")
    return used.groupBy("usage_date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("subscribers"))


def active_in_spans(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` with ``active_est``, the estimated number of subscribers active from ``first_day`` to ``last_day``.

    Answered from the daily ``sketches`` alone; someone active on several days counts once.
    """
    days = spans.distinct().withColumn("usage_date", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(sketches, "usage_date").groupBy(*spans.columns).agg(
        F.hll_sketch_estimate(F.hll_union_agg("subscribers")).cast("double").alias("active_est")
    )
    return spans.join(merged, spans.columns, "left").fillna(0.0, "active_est")


def active_subscribers_by_day(sketches: DataFrame, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """Subscribers active in the 7 and in the 30 days that end with each day."""
    calendar = sketches.sparkSession.range(1).select(F.explode(F.sequence(F.lit(from_day), F.lit(to_day))).alias("last_day"))
    spans = calendar.withColumn("length", F.explode(F.array(F.lit(7), F.lit(30)))).withColumn(
        "first_day", F.expr("date_sub(last_day, length - 1)")
    )
    of_length = lambda n: F.max(F.when(F.col("length") == n, F.col("active_est"))).alias(f"active_{n}d_est")
    return active_in_spans(sketches, spans).groupBy(F.col("last_day").alias("day")).agg(of_length(7), of_length(30))


def heavy_hitter_senders(messages: DataFrame, phi: float = 0.01) -> DataFrame:
    """Senders holding at least ``phi`` of a month's messages, with counts."""
    dated = first_deliveries(messages).filter(
        F.col("message_date").isNotNull() & F.col("user_id").isNotNull()
    )
    per_sender = dated.groupBy(F.trunc("message_date", "month").alias("dt_month"), "user_id").agg(
        F.count(F.lit(1)).alias("messages_est")
    )
    totals = per_sender.groupBy("dt_month").agg(F.sum("messages_est").alias("_total"))
    # One row per calendar month: bounded by the calendar, not by the data.
    joined = per_sender.join(F.broadcast(totals), "dt_month")
    return joined.filter(F.col("messages_est") >= F.col("_total") * F.lit(phi)).select(
        "dt_month",
        "user_id",
        "messages_est",
        (F.col("messages_est") / F.col("_total")).cast("double").alias("share_est"),
    )

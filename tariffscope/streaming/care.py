"""Streams for customer care: cases of repeated contacts, and subscribers who fell silent.

Both jobs add what a micro-batch brings to small per-day tables, one folder per batch, so a
batch that runs again after a stop replaces its own rows, and late records need no special path.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffscope.functions.text import cleaned
from tariffscope.operators.billing import FIRST_CALLS_SQL, FIRST_MESSAGES_SQL, FIRST_SESSIONS_SQL
from tariffscope.sources.schemas import CONTACTS, SERVICES
from tariffscope.streaming import deliveries as d


def support_cases(days: DataFrame, gap_days: int = 7) -> DataFrame:
    """Longest runs of a subscriber's contacts on one topic, at most ``gap_days`` days apart.

    ``days`` counts contacts (``contacts``) and the worst rating by ``user_id``, ``topic`` and
    ``day``; a day may have several rows.  They are added up first, so a subscriber's topic has
    no more rows than days, however often they call.
    """
    key = ["user_id", "topic"]
    days = days.groupBy(*key, "day").agg(F.sum("contacts").alias("contacts"), F.min("worst_rating").alias("worst_rating"))
    in_order = Window.partitionBy(*key).orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap_days, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("case", F.sum("starts").over(in_order))
    return numbered.groupBy(*key, "case").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum("contacts").alias("contacts"),
        F.min("worst_rating").alias("worst_rating"),
    ).drop("case")


def stream_support_cases(spark: SparkSession, contacts_path: str, state_dir: str, gap_days: int = 7,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Group contacts into cases as they arrive; returns the cases as they stand.

    Each contact counts once, as first delivered.  Contacts without a subscriber, date or topic
    belong to no case.  A late contact extends a case or joins two, for cases are read off the
    days with contacts.
    """
    reader = spark.readStream.schema(CONTACTS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(d.stream_source_path(contacts_path)).select(
        F.lit("contacts").alias("service"), F.col("contact_id").alias("id"),
        "user_id", F.col("contact_date").alias("day"), "topic", "rating", "loaded_at",
    )
    days_dir = os.path.join(state_dir, "days")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = d.new_records(batch, state_dir, batch_id).where("user_id IS NOT NULL AND day IS NOT NULL AND topic IS NOT NULL")
        days = fresh.groupBy("user_id", cleaned("topic").alias("topic"), "day").agg(
            F.count("*").alias("contacts"), F.min(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("worst_rating")
        )
        d.write_batch(days, days_dir, batch_id)

    d.run(stream, handle, os.path.join(state_dir, "checkpoint")).awaitTermination()
    return support_cases(spark.read.parquet(days_dir), gap_days)


def _alert_at(silence_days: int) -> Column:
    return F.date_add("usage_date", silence_days).cast("timestamp_ntz")


def _moment(time: dt.datetime | None) -> Column:
    """A time without a zone; ``lit`` alone would read it in the session's zone."""
    return F.lit(time and str(time)).cast("timestamp_ntz")


def silences(days: DataFrame, silence_days: int, after: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Alerts due later than ``after`` and not later than ``until``.

    ``days`` has ``user_id``, ``usage_date`` and ``arrived``, the arrival of a record of that day;
    its date is enough, since alerts are due at midnight.
    A day raises an alert if one of its records had arrived when the alert was due, and none of
    a later day had.  Only days whose alerts are due after ``after`` are read: all later days are
    among them.
    """
    due = _alert_at(silence_days)
    if after is not None:
        # The bound on the date alone lets the scan skip files.
        first = after.date() - dt.timedelta(silence_days)
        days = days.where((F.col("usage_date") >= F.lit(first)) & (due > _moment(after)))
    # Few rows share a day, so they go straight to the subscriber's other days.
    known = days.repartition("user_id").groupBy("user_id", "usage_date").agg(F.min("arrived").alias("arrived"))
    later = Window.partitionBy("user_id").orderBy(F.desc("usage_date")).rowsBetween(Window.unboundedPreceding, -1)
    silent = (
        known.withColumn("returned", F.min("arrived").over(later))
        .withColumn("alert_at", due)
        .where("arrived < alert_at AND (returned IS NULL OR returned >= alert_at)")
    )
    return silent.where(F.col("alert_at") <= _moment(until)).select("user_id", "usage_date", "alert_at")


def _clocks(arrivals: DataFrame) -> list[dt.datetime]:
    """The latest arrival of each feed that has delivered anything."""
    return [r.latest for r in arrivals.groupBy("service").agg(F.max("latest").alias("latest")).collect()]


def stream_silence_alerts(spark: SparkSession, feeds: dict[str, str], state_dir: str, silence_days: int = 30,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert on each subscriber without usage for ``silence_days`` days, on the day this is so.

    The clock is the arrival time of the feeds, not a subscriber's next record.  A batch writes
    the alerts that came due since the batch before to ``alerts`` under ``state_dir``, each once.
    It goes by the feed that lags most, since the others can't rule out usage that is still to
    come from it.  The result also holds the alerts that are due by the latest arrival of any
    feed; those are written once all feeds have come that far.
    """
    days_dir, arrivals_dir, alerts_dir = (os.path.join(state_dir, name) for name in ("days", "arrivals", "alerts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = d.earlier_batches(spark, arrivals_dir, batch_id)
        before = _clocks(earlier) if earlier is not None else []
        d.write_batch(batch.groupBy("service").agg(F.max("loaded_at").alias("latest")), arrivals_dir, batch_id)
        fresh = d.new_records(batch, state_dir, batch_id)
        used = fresh.where("user_id IS NOT NULL AND usage_date <= CAST(loaded_at AS DATE)")
        arrived = F.col("loaded_at").cast("date").cast("timestamp_ntz")
        days = used.groupBy("user_id", "usage_date").agg(F.min(arrived).alias("arrived"))
        d.write_batch(days.sortWithinPartitions("usage_date"), days_dir, batch_id)
        now = _clocks(spark.read.parquet(arrivals_dir).where(F.col("batch_id") <= batch_id))
        if len(now) == len(feeds):
            after = min(before) if len(before) == len(feeds) else None
            seen = spark.read.parquet(days_dir).where(F.col("batch_id") <= batch_id)
            d.write_batch(silences(seen, silence_days, after, min(now)), alerts_dir, batch_id)

    stream = d.usage_stream(spark, feeds, max_files_per_trigger)
    d.run(stream, handle, os.path.join(state_dir, "checkpoint")).awaitTermination()
    days, clocks = spark.read.parquet(days_dir), _clocks(spark.read.parquet(arrivals_dir))
    raised = len(clocks) == len(feeds)
    alerts = silences(days, silence_days, min(clocks) if raised else None, max(clocks, default=None))
    if raised:
        alerts = spark.read.parquet(alerts_dir).drop("batch_id").unionByName(alerts)
    return alerts.withColumnRenamed("usage_date", "last_usage_date")


_FIRST_USE_SQL = " UNION ALL ".join(
    f"SELECT user_id, {SERVICES[service][0]} AS usage_date, loaded_at FROM ({first})"
    for service, first in zip(SERVICES, (FIRST_CALLS_SQL, FIRST_SESSIONS_SQL, FIRST_MESSAGES_SQL))
)

SILENCE_ALERTS_SQL = f"""
WITH used AS (
    SELECT user_id, usage_date, min(loaded_at) AS arrived FROM ({_FIRST_USE_SQL})
    WHERE user_id IS NOT NULL AND usage_date <= CAST(loaded_at AS DATE) GROUP BY ALL
), latest AS (
    SELECT greatest((SELECT max(loaded_at) FROM calls), (SELECT max(loaded_at) FROM internet),
                    (SELECT max(loaded_at) FROM messages)) AS now
)
SELECT user_id, usage_date AS last_usage_date, CAST(usage_date + 30 AS TIMESTAMP) AS alert_at
FROM used u, latest
WHERE arrived < usage_date + 30 AND usage_date + 30 <= now
  AND NOT EXISTS (SELECT 1 FROM used v WHERE v.user_id = u.user_id AND v.usage_date > u.usage_date AND v.arrived < u.usage_date + 30)
"""

SUPPORT_CASES_SQL = """
WITH told AS (
    SELECT user_id, lower(trim(regexp_replace(nfc_normalize(topic), '\\s+', ' ', 'g'))) AS topic, contact_date, rating, contact_id
    FROM (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at) = 1)
    WHERE user_id IS NOT NULL AND contact_date IS NOT NULL AND topic IS NOT NULL
), marked AS (
    SELECT *, contact_date - lag(contact_date, 1, DATE '1900-01-01') OVER same > 7 AS starts
    FROM told WINDOW same AS (PARTITION BY user_id, topic ORDER BY contact_date, contact_id)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id, topic ORDER BY contact_date, contact_id) AS run FROM marked
)
SELECT user_id, topic, min(contact_date) AS first_date, max(contact_date) AS last_date, count(*) AS contacts,
       min(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS worst_rating
FROM numbered GROUP BY user_id, topic, run
"""

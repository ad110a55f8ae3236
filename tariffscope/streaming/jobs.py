"""Streaming jobs over the usage feeds: ingestion, running monthly usage,
late-arrival counts and overage alerts.

Each job keeps its state in folders under ``state_dir`` written one folder
per micro-batch (see :mod:`tariffscope.streaming.deliveries`), and returns
its result as a DataFrame over those folders.  Run them with
``available_now=True`` to process what has arrived and stop, or with a
processing-time trigger to keep running; a stopped job resumes from its
checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffscope.operators.billing import (
    CURRENT_USERS_SQL,
    FIRST_CALLS_SQL,
    FIRST_MESSAGES_SQL,
    FIRST_SESSIONS_SQL,
    priced_subscribers,
)
from tariffscope.operators.usage import K, MONTHLY_USAGE_SQL, usage_metric_columns
from tariffscope.sources.scratch import Scratch
from tariffscope.sources.storage import replace_table
from tariffscope.sources.tables import BillingTables
from tariffscope.streaming import deliveries as d

ALLOWANCE_OF = {
    "calls": "minutes_included",
    "internet": "mb_per_month_included",
    "messages": "messages_included",
}


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_messages(spark: SparkSession, feed_path: str, state_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Write each message id once, at its first delivery, as the feed arrives."""
    stream = d.usage_stream(spark, {"messages": feed_path}, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        d.new_records(batch, state_dir, batch_id)

    query = d.run(stream, handle, os.path.join(state_dir, "checkpoint"), available_now)
    if not available_now:
        return query
    _wait(query)
    return d.recorded(spark, state_dir).select(
        "id", F.col("usage_date").alias("message_date"), "user_id", "loaded_at"
    )


def _usage_deltas(records: DataFrame) -> DataFrame:
    service = F.col("service")
    return records.groupBy(*K).agg(
        F.sum("minutes").alias("_minutes_sum"),
        F.sum("mb").alias("_mb_sum"),
        F.count_if(service == "messages").alias("_sms"),
        F.count_if(service == "calls").alias("_calls"),
        F.count_if(service == "internet").alias("_sessions"),
    )


def monthly_usage_from_deltas(deltas: DataFrame) -> DataFrame:
    """Subscriber-month usage from per-batch partial sums."""
    totals = deltas.groupBy(*K).agg(
        F.ceil(F.sum("_minutes_sum")).cast("bigint").alias("_minutes"),
        F.sum("_mb_sum").cast("decimal(22,2)").alias("_mb"),
        F.sum("_sms").alias("_sms"),
        F.sum("_calls").alias("_calls"),
        F.sum("_sessions").alias("_sessions"),
    )
    return totals.select(*K, *usage_metric_columns())


def stream_monthly_usage(spark: SparkSession, feeds: dict[str, str], state_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Running subscriber-month totals of minutes, MB and messages.

    Each batch adds the partial sums of its new records; the totals are the
    sums of those partials, so late records update their month like any other.
    """
    stream = d.usage_stream(spark, feeds, max_files_per_trigger)
    deltas_dir = os.path.join(state_dir, "deltas")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = d.new_records(batch, state_dir, batch_id)
        d.write_batch(_usage_deltas(fresh), deltas_dir, batch_id)

    query = d.run(stream, handle, os.path.join(state_dir, "checkpoint"), available_now)
    if not available_now:
        return query
    _wait(query)
    return monthly_usage_from_deltas(spark.read.parquet(deltas_dir).drop("batch_id"))


def month_close(close_days: int):
    """Start of the day ``close_days`` days into the month after ``dt_month``."""
    return F.date_add(F.add_months(F.col("dt_month"), 1), close_days).cast("timestamp_ntz")


def _late_deltas(records: DataFrame, close_days: int) -> DataFrame:
    close = month_close(close_days)
    late = records.filter(F.col("dt_month").isNotNull() & (F.col("loaded_at") >= close))
    # Both times carry no zone, so no clock change falls between them.
    waited = F.col("loaded_at") - close
    amount = F.when(F.col("service") == "messages", F.lit(1)).otherwise(F.coalesce("minutes", "mb"))
    return late.groupBy("service", "dt_month").agg(
        F.count(F.lit(1)).alias("late_records"),
        F.sum(amount).alias("_quantity"),
        F.max(F.extract(F.lit("DAY"), waited)).alias("_delay"),
    )


def stream_late_arrivals(spark: SparkSession, feeds: dict[str, str], state_dir: str, close_days: int = 5,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Per service and usage month, records first delivered after the month's close."""
    stream = d.usage_stream(spark, feeds, max_files_per_trigger)
    deltas_dir = os.path.join(state_dir, "late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = d.new_records(batch, state_dir, batch_id)
        d.write_batch(_late_deltas(fresh, close_days), deltas_dir, batch_id)

    query = d.run(stream, handle, os.path.join(state_dir, "checkpoint"), available_now)
    if not available_now:
        return query
    _wait(query)
    deltas = spark.read.parquet(deltas_dir)
    return deltas.groupBy("service", "dt_month").agg(
        F.sum("late_records").alias("late_records"),
        F.sum("_quantity").cast("decimal(38,2)").alias("late_quantity"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def _allowances(tables: BillingTables) -> DataFrame:
    """(user_id, service) -> tariff, allowance for priced current subscribers."""
    priced = priced_subscribers(tables, ()).select("user_id", "tariff", *ALLOWANCE_OF.values())
    service_allowance = F.explode(
        F.array(*[
            F.struct(F.lit(s).alias("service"), F.col(c).alias("allowance"))
            for s, c in ALLOWANCE_OF.items()
        ])
    )
    return priced.select("user_id", "tariff", service_allowance.alias("_a")).select(
        "user_id", "tariff", "_a.service", "_a.allowance"
    ).filter(F.col("allowance").isNotNull())


KEY = ["user_id", "dt_month", "service"]


def _amounts(records: DataFrame) -> DataFrame:
    """What each record adds to its key's usage (``_v``), and whether that is known; records without a key add nothing."""
    is_message = F.col("service") == "messages"
    amount = F.coalesce("minutes", "mb")
    return records.filter(F.col("user_id").isNotNull() & F.col("dt_month").isNotNull()).select(
        *KEY, "id", "loaded_at", F.col("loaded_at").cast("date").alias("_day"),
        F.when(is_message, F.lit(1)).otherwise(F.coalesce(amount, F.lit(0))).cast("decimal(12,2)").alias("_v"),
        (is_message | amount.isNotNull()).alias("_known"),
    )


def key_usage(records: DataFrame) -> DataFrame:
    """Usage of each (subscriber, month, service) in ``records``: ``_amount`` (null for messages and unknown amounts),
    the number of records ``_n``, and ``_most``, which running usage can rise by at most."""
    measured = F.col("_known") & (F.col("service") != "messages")
    return _amounts(records).groupBy(*KEY).agg(
        F.sum(F.when(measured, F.col("_v"))).cast("decimal(38,2)").alias("_amount"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.greatest("_v", F.lit(0))).cast("decimal(38,2)").alias("_most"),
    )


def crossing_alerts(fresh: DataFrame, prior: DataFrame | None, alerted: DataFrame | None,
                    allowances: DataFrame, usage: DataFrame | None = None, scratch: Scratch | None = None) -> DataFrame:
    """First records of ``fresh`` after which a key's running usage exceeds
    its allowance, given the keys' usage before (``prior``) and the keys
    already alerted.  ``usage`` is the ``key_usage`` of ``fresh``, if it is at hand.

    Running usage is a prefix sum in arrival order, and one key (a gateway
    subscriber's messages in a month) may hold a large share of a batch, so
    the sum is taken in levels instead of one window over the key:

    1. plan terms and earlier usage join each key's total, which tells the
       keys that can cross their allowance at all;
    2. the records of these keys are kept in ``scratch``, if given, for both later levels read them;
    3. they are added up by day of arrival, and these totals get
       running sums across the key's days;
    4. only the records of the days on which a key can cross its allowance
       get running sums within their day.

    No task ever holds more than one day of a key.  Most keys stay within
    their allowance, so the few that can cross, and later their days, are the
    side that a join holds in memory; records stream past them, and only those
    that match are added up by day or sorted.
    """
    usage = key_usage(fresh) if usage is None else usage
    open_keys = usage.select(*KEY, "_most").join(allowances, ["user_id", "service"])
    if alerted is not None:
        open_keys = open_keys.join(alerted.select(*KEY), KEY, "left_anti")
    if prior is not None:
        used = F.when(F.col("service") == "messages", F.sum("_n")).otherwise(F.sum("_amount")).cast("decimal(38,2)")
        open_keys = open_keys.join(prior.groupBy(*KEY).agg(used.alias("_prior")), KEY, "left")
    else:
        open_keys = open_keys.withColumn("_prior", F.lit(None).cast("decimal(38,2)"))
    open_keys = open_keys.where(F.coalesce("_prior", F.lit(0)) + F.col("_most") > F.col("allowance")).drop("_most")

    rows = _amounts(fresh).join(open_keys.hint("shuffle_hash"), KEY)
    if scratch is not None:
        rows = scratch.keep(rows, "open_records")
    days = rows.groupBy(*KEY, "_day", "tariff", "allowance", "_prior").agg(
        F.sum("_v").alias("_s"), F.sum(F.greatest("_v", F.lit(0))).alias("_most"), F.max("_known").alias("_h")
    )
    before = Window.partitionBy(*KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({
        "_s_before": F.sum("_s").over(before), "_h_before": F.coalesce(F.max("_h").over(before), F.lit(False)),
    })
    start = F.coalesce("_prior", F.lit(0)) + F.coalesce("_s_before", F.lit(0))
    days = days.withColumn("_start", start.cast("decimal(38,2)"))
    # A day that starts above the allowance comes after the crossing, unless it is the key's first.
    can_cross = (F.col("_start") <= F.col("allowance")) | F.col("_s_before").isNull()
    days = days.where(can_cross & (F.col("_start") + F.col("_most") > F.col("allowance"))).select(
        *KEY, "_day", "tariff", "allowance", "_start", (F.col("_prior").isNotNull() | F.col("_h_before")).alias("_known_before")
    )

    in_day = Window.partitionBy(*KEY, "_day").orderBy("loaded_at", "id").rowsBetween(Window.unboundedPreceding, 0)
    total = F.when(F.col("_known_before") | F.max("_known").over(in_day), F.col("_start") + F.sum("_v").over(in_day))
    running = F.when(F.col("service") == "calls", F.ceil(total).cast("decimal(22,2)")).otherwise(total.cast("decimal(22,2)"))
    rows = rows.drop("tariff", "allowance", "_prior")
    over = rows.join(days.hint("shuffle_hash"), [*KEY, "_day"]).withColumn("_usage", running).filter(F.col("_usage") > F.col("allowance"))
    first = over.groupBy(*KEY).agg(
        F.min(F.struct("loaded_at", "id", "_usage", "tariff", "allowance")).alias("_c")
    )
    return first.select(
        "user_id",
        "dt_month",
        "service",
        F.col("_c.tariff").alias("tariff"),
        F.col("_c.allowance").cast("int").alias("allowance"),
        F.col("_c.id").alias("crossing_id"),
        F.col("_c.loaded_at").alias("crossed_at"),
        F.col("_c._usage").alias("usage_at_crossing"),
    )


def stream_overage_alerts(spark: SparkSession, feeds: dict[str, str], tables: BillingTables, state_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """One alert per (subscriber, month, service) at the record whose arrival
    first takes running usage above the plan's allowance; never withdrawn."""
    stream = d.usage_stream(spark, feeds, max_files_per_trigger)
    # The plan terms of current subscribers are fixed for the run: resolve
    # them once, not in every micro-batch.
    allowances_dir = os.path.join(state_dir, "allowances")
    replace_table(_allowances(tables), allowances_dir)
    allowances = spark.read.parquet(allowances_dir)
    usage_dir = os.path.join(state_dir, "key_usage")
    alerts_dir = os.path.join(state_dir, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = d.new_records(batch, state_dir, batch_id)
        # Only the months this batch touches can change; the filter reaches
        # the scans of the earlier state, written sorted by month.
        months = [r[0] for r in fresh.select("dt_month").distinct().collect() if r[0] is not None]
        in_batch = F.col("dt_month").isin(months)
        prior = d.earlier_batches(spark, usage_dir, batch_id)
        alerted = d.earlier_batches(spark, alerts_dir, batch_id)
        prior = prior.filter(in_batch) if prior is not None else None
        alerted = alerted.filter(in_batch) if alerted is not None else None
        usage = d.write_batch(key_usage(fresh).sortWithinPartitions("dt_month"), usage_dir, batch_id)
        scratch = Scratch(spark, "overage-alerts")
        alerts = crossing_alerts(fresh, prior, alerted, allowances, usage, scratch)
        d.write_batch(alerts.sortWithinPartitions("dt_month"), alerts_dir, batch_id)
        scratch.drop("open_records")

    query = d.run(stream, handle, os.path.join(state_dir, "checkpoint"), available_now)
    if not available_now:
        return query
    _wait(query)
    return spark.read.parquet(alerts_dir).drop("batch_id")


def _first_records_sql(message_amount: str) -> str:
    """All services' first deliveries in one relation (DuckDB)."""
    return f"""
SELECT 'calls' AS service, id, user_id, CAST(date_trunc('month', call_date) AS DATE) AS dt_month,
       CAST(duration AS DECIMAL(38,2)) AS amount, loaded_at FROM ({FIRST_CALLS_SQL})
UNION ALL
SELECT 'internet', id, user_id, CAST(date_trunc('month', session_date) AS DATE),
       CAST(mb_used AS DECIMAL(38,2)), loaded_at FROM ({FIRST_SESSIONS_SQL})
UNION ALL
SELECT 'messages', id, user_id, CAST(date_trunc('month', message_date) AS DATE),
       {message_amount}, loaded_at FROM ({FIRST_MESSAGES_SQL})
"""


# Reference SQL: once every row has arrived, each streaming job equals these
# batch queries over the whole tables.
STREAM_INGEST_MESSAGES_SQL = f"SELECT id, message_date, user_id, loaded_at FROM ({FIRST_MESSAGES_SQL})"

STREAM_MONTHLY_USAGE_SQL = MONTHLY_USAGE_SQL

STREAM_LATE_ARRIVALS_SQL = f"""
WITH r AS ({_first_records_sql("CAST(1 AS DECIMAL(38,2))")}),
l AS (SELECT *, CAST(dt_month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS closed_at
      FROM r WHERE dt_month IS NOT NULL)
SELECT service, dt_month, CAST(count(*) AS BIGINT) AS late_records,
       CAST(sum(amount) AS DECIMAL(38,2)) AS late_quantity,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(closed_at)) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM l WHERE loaded_at >= closed_at
GROUP BY 1, 2
"""

STREAM_OVERAGE_ALERTS_SQL = f"""
WITH cu AS ({CURRENT_USERS_SQL}),
r AS ({_first_records_sql("CAST(NULL AS DECIMAL(38,2))")}),
p AS (SELECT r.*, cu.tariff,
             CASE r.service WHEN 'calls' THEN t.minutes_included
                            WHEN 'internet' THEN t.mb_per_month_included
                            ELSE t.messages_included END AS allowance
      FROM r JOIN cu ON r.user_id = cu.user_id JOIN tariffs t ON t.tariff_name = cu.tariff
      WHERE r.dt_month IS NOT NULL),
run AS (SELECT p.*,
          CASE service WHEN 'messages' THEN CAST(count(*) OVER w AS DECIMAL(22,2))
                       WHEN 'calls' THEN CAST(ceil(sum(amount) OVER w) AS DECIMAL(22,2))
                       ELSE CAST(sum(amount) OVER w AS DECIMAL(22,2)) END AS running
        FROM p
        WINDOW w AS (PARTITION BY user_id, dt_month, service ORDER BY loaded_at, id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_id, dt_month, service, tariff, CAST(allowance AS INTEGER) AS allowance, id AS crossing_id,
       loaded_at AS crossed_at, running AS usage_at_crossing
FROM run WHERE allowance IS NOT NULL AND running > allowance
QUALIFY row_number() OVER (PARTITION BY user_id, dt_month, service ORDER BY loaded_at, id) = 1
"""

"""Subscriber-base, trend and sketch jobs over a folder of billing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.operators import (
    billing,
    churn,
    contacts,
    forecast,
    people,
    segments,
    shifts,
    sketches,
    subscribers,
    trends,
    usage,
)
from tariffscope.sources.scratch import Scratch
from tariffscope.sources.storage import job_dir, write_table
from tariffscope.sources.tables import load_contacts, load_tables, table_path


def cohort_retention(spark: SparkSession, base_dir: str, to_month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    return subscribers.cohort_retention(load_tables(spark, base_dir).users, to_month)


def monthly_churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscribers.monthly_churn_rate(load_tables(spark, base_dir).users)


def dormant_subscribers(spark: SparkSession, base_dir: str,
                        as_of_month: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    return subscribers.dormant_subscribers(load_tables(spark, base_dir), as_of_month)


def messages_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscribers.messages_by_age_band(load_tables(spark, base_dir))


def daily_usage_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscribers.daily_usage_by_city(load_tables(spark, base_dir))


def top_data_users_per_month(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return trends.top_data_users_per_month(load_tables(spark, base_dir).internet, k)


def usage_trend_all_services(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.usage_trend_all_services(load_tables(spark, base_dir))


def usage_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.usage_spike_alerts(load_tables(spark, base_dir).internet)


def approx_daily_active_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_daily_active_subscribers(load_tables(spark, base_dir))


def heavy_hitter_senders(spark: SparkSession, base_dir: str, phi: float = 0.01) -> DataFrame:
    return sketches.heavy_hitter_senders(load_tables(spark, base_dir).messages, phi)


def usage_segments_kmeans(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """Subscribers grouped into ``k`` usage segments (see
    :mod:`tariffscope.operators.segments`); the features are written once to
    the job folder and every k-means pass reads them from there."""
    path = table_path(job_dir(spark, "usage_segments_kmeans", base_dir, out_dir), "features")
    segments.usage_features(load_tables(spark, base_dir)).write.mode("overwrite").parquet(path)
    return segments.usage_segments(spark.read.parquet(path), k, seed)


def data_usage_forecast(spark: SparkSession, base_dir: str, target_month: dt.date = dt.date(2024, 12, 1),
                        first_month: dt.date = dt.date(2024, 1, 1), out_dir: str | None = None) -> DataFrame:
    """Each subscriber's forecast data use for ``target_month`` from the
    months since ``first_month`` (see :mod:`tariffscope.operators.forecast`),
    beside the actual value when there is one.

    The subscriber-month totals are written once to the job folder; the
    fitting, scoring and forecasting passes read them from there.
    """
    path = table_path(job_dir(spark, "data_usage_forecast", base_dir, out_dir), "monthly_mb")
    monthly = usage.monthly_data_mb(load_tables(spark, base_dir).internet).filter(
        F.col("user_id").isNotNull() & F.col("dt_month").isNotNull()
    )
    monthly.write.mode("overwrite").parquet(path)
    monthly = spark.read.parquet(path)
    forecasts = forecast.forecast_data_use(monthly, first_month, target_month)
    actual = monthly.filter(F.col("dt_month") == F.lit(target_month)).select(
        "user_id", F.col("month_mb_traffic").alias("actual_mb")
    )
    return forecasts.join(actual, "user_id", "left").select("user_id", "forecast_mb", "actual_mb")


def churn_propensity_model(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 1, 1),
                           first_origin: dt.date = dt.date(2024, 1, 1), horizon: int = 3,
                           out_dir: str | None = None) -> DataFrame:
    """Churn probability within ``horizon`` months for every subscriber
    active at ``as_of`` (see :mod:`tariffscope.operators.churn`).

    The monthly usage and the labelled snapshots are written once to the job
    folder; training and scoring both start from the former, and the model's
    passes (indexing the plans, every optimiser step) read the latter.
    """
    tables = load_tables(spark, base_dir)
    folder = job_dir(spark, "churn_propensity_model", base_dir, out_dir)
    months = write_table(usage.monthly_usage(tables), table_path(folder, "months"))
    examples = churn.churn_examples(tables.users, months, first_origin, as_of, horizon)
    examples = write_table(examples, table_path(folder, "examples"))
    return churn.churn_scores(examples, churn.snapshots(tables.users, months, as_of, as_of, horizon))


def active_subscribers_any_period(spark: SparkSession, base_dir: str, from_day: dt.date = dt.date(2024, 1, 1),
                                  to_day: dt.date = dt.date(2024, 12, 31), out_dir: str | None = None) -> DataFrame:
    """Write a sketch of each usage day's subscribers, and estimate from the sketches how many were
    active in the week and in the 30 days up to each day.

    The written ``sketches`` answer any other span too (:func:`tariffscope.operators.sketches.active_in_spans`).
    """
    path = table_path(job_dir(spark, "active_subscribers_any_period", base_dir, out_dir), "sketches")
    written = write_table(sketches.daily_subscriber_sketches(load_tables(spark, base_dir)), path)
    return sketches.active_subscribers_by_day(written, from_day, to_day)


def bill_shock_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a bill above the monthly fee is followed by more contacts, worse ratings or departures."""
    bills = billing.bill_details(load_tables(spark, base_dir), attributes=("churn_date",))
    return contacts.bill_shock_effects(bills, load_contacts(spark, base_dir))


def paths_to_leaving(spark: SparkSession, base_dir: str, first_left: dt.date = dt.date(2024, 4, 1),
                     last_left: dt.date = dt.date(2025, 1, 31), days: int = 90, out_dir: str | None = None) -> DataFrame:
    """Series of contacts and exceeded allowances before a departure, and how common they are among those who stay.

    The steps are written once to the job folder; the passes for each length read them there.
    """
    tables = load_tables(spark, base_dir)
    folder = job_dir(spark, "paths_to_leaving", base_dir, out_dir)
    seen = write_table(contacts.observed_people(tables.users, first_left, last_left), table_path(folder, "people"))
    steps = contacts.life_steps(seen, billing.monthly_bills(tables), load_contacts(spark, base_dir), days)
    steps = write_table(steps, table_path(folder, "steps"))
    size = seen.agg(F.count_if("left").alias("leavers"), F.count_if(~F.col("left")).alias("stayers")).first()
    return contacts.paths_to_leaving(steps, size.leavers, size.stayers)


def local_traffic_shifts(spark: SparkSession, base_dir: str, from_day: dt.date = dt.date(2024, 1, 1),
                         to_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Days on which a city's share of a service's traffic moved to a lasting new level."""
    shares = shifts.daily_city_shares(load_tables(spark, base_dir), from_day, to_day)
    return shifts.traffic_shifts(shares, from_day, to_day)


def same_person_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriptions that probably belong to one person, by age and name."""
    scratch = Scratch(spark, "people")
    return scratch.finish(people.same_person_subscriptions(load_tables(spark, base_dir).users, scratch), "result")

"""Streaming jobs over the feeds stored under a base folder.

Each job streams the feeds of ``base_dir`` (the file stream picks up new
files as they land), keeps its progress and state under ``state_dir`` (by
default a folder under the session's checkpoint directory named for the job
and its input), processes what has arrived and returns the job's result.
Rerunning a job resumes from its saved progress, so it only handles files
that arrived since.  ``max_files`` limits the files of each feed that one
micro-batch takes, so that a long history is not handled as a single batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.sources.storage import job_dir
from tariffscope.sources.tables import load_tables, table_path
from tariffscope.streaming import care, jobs

USAGE_FEEDS = ("calls", "internet", "messages")


def _feeds(base_dir: str) -> dict[str, str]:
    return {service: table_path(base_dir, service) for service in USAGE_FEEDS}


def stream_ingest_messages(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    state = job_dir(spark, "stream_ingest_messages", base_dir, state_dir)
    return jobs.stream_ingest_messages(spark, table_path(base_dir, "messages"), state, max_files)


def stream_monthly_usage(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    state = job_dir(spark, "stream_monthly_usage", base_dir, state_dir)
    return jobs.stream_monthly_usage(spark, _feeds(base_dir), state, max_files)


def stream_late_arrivals(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                         close_days: int = 5, max_files: int | None = None) -> DataFrame:
    state = job_dir(spark, "stream_late_arrivals", base_dir, state_dir)
    return jobs.stream_late_arrivals(spark, _feeds(base_dir), state, close_days, max_files)


def stream_overage_alerts(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    state = job_dir(spark, "stream_overage_alerts", base_dir, state_dir)
    return jobs.stream_overage_alerts(spark, _feeds(base_dir), load_tables(spark, base_dir), state, max_files)


def stream_support_cases(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                         gap_days: int = 7, max_files: int | None = None) -> DataFrame:
    state = job_dir(spark, "stream_support_cases", base_dir, state_dir)
    return care.stream_support_cases(spark, table_path(base_dir, "contacts"), state, gap_days, max_files)


def stream_silence_alerts(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          silence_days: int = 30, max_files: int | None = None) -> DataFrame:
    state = job_dir(spark, "stream_silence_alerts", base_dir, state_dir)
    return care.stream_silence_alerts(spark, _feeds(base_dir), state, silence_days, max_files)

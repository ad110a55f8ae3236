"""Exactly-once micro-batch processing of the usage feeds.

The feeds are read as file streams in arrival order.  Each micro-batch is
handled by ``foreachBatch`` with the batch id Structured Streaming assigns:

1. The batch is folded to one row per (service, id), keeping the earliest
   delivery, and ids already recorded by *earlier* batches are dropped.
2. The new records are written to ``records/batch_id=<b>``, replacing that
   folder; every derived output of the batch is written the same way.

Because step 1 reads only batches before ``b``, a batch replayed after a stop
(Structured Streaming replays the last uncommitted batch with the same id
and data) recomputes exactly the same rows and overwrites its own folders,
so nothing is lost or counted twice.  A redelivery arriving weeks later is
recognised by its id and dropped.  Progress lives in the query's checkpoint
location, under the session's checkpoint directory by default.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tariffscope.functions.columns import month_start
from tariffscope.sources.schemas import SCHEMAS, SERVICES
from tariffscope.sources.storage import path_exists, write_table
from tariffscope.sources.tables import earliest_rows


# Ids in order, and the dates and arrivals that rise with them, take little room as differences.
AS_DIFFERENCES = {"parquet.writer.version": "v2"}


def stream_source_path(path: str) -> str:
    """A file stream needs a folder or a glob; a single file is globbed by name."""
    if path.endswith(".parquet") and not path.endswith("/"):
        head, tail = os.path.split(path.rstrip("/"))
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_feed_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A usage feed as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def as_records(feed: DataFrame, service: str) -> DataFrame:
    """A feed's rows in the common record shape."""
    date_col, _ = SERVICES[service]
    return feed.select(
        F.lit(service).alias("service"),
        "id",
        "user_id",
        F.col(date_col).alias("usage_date"),
        month_start(date_col).alias("dt_month"),
        (F.col("duration") if service == "calls" else F.lit(None).cast("decimal(12,2)")).alias("minutes"),
        (F.col("mb_used") if service == "internet" else F.lit(None).cast("decimal(12,2)")).alias("mb"),
        "loaded_at",
    )


def usage_stream(spark: SparkSession, feeds: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The union of the given feeds (service -> path) as one record stream."""
    parts = [
        as_records(read_feed_stream(spark, path, service, max_files_per_trigger), service)
        for service, path in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def earlier_batches(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote under ``folder``."""
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).filter(F.col("batch_id") < batch_id)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Replace ``folder/batch_id=<b>`` with ``df``, which reads only earlier batches; return it read back.

    After a stop the batch runs again and writes the folder anew, so it needs no copy beside it.
    """
    return write_table(df, f"{folder.rstrip('/')}/batch_id={batch_id}", **AS_DIFFERENCES)


def id_ranges(records: DataFrame) -> Column | None:
    """A filter matching ids within each service's id range in ``records``
    (a few rows of bounds), or None when there are no records.

    Earlier records outside the ranges cannot match, and the filter reaches
    the Parquet scan, where row-group statistics skip them; ids rise with
    time, so a batch usually reads only the newest row groups of its history.
    """
    bounds = records.groupBy("service").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect()
    if not bounds:
        return None
    cond = None
    for b in bounds:
        one = (F.col("service") == F.lit(b.service)) & F.col("id").between(b.lo, b.hi)
        cond = one if cond is None else cond | one
    return cond


def new_records(batch: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """Record the batch's ids that no earlier batch recorded; return them.

    Records are written sorted by (service, id) so that the id-range filter
    of later batches prunes whole row groups.  The range is read off the batch
    as it came, which needs no shuffle.
    """
    spark = batch.sparkSession
    folder = os.path.join(state_dir, "records")
    fresh = earliest_rows(batch, ["service", "id"])
    seen = earlier_batches(spark, folder, batch_id)
    if seen is not None:
        ranges = id_ranges(batch)
        if ranges is not None:
            seen = seen.filter(ranges)
        fresh = fresh.join(seen.select("service", "id"), ["service", "id"], "left_anti")
    return write_batch(fresh.sortWithinPartitions("service", "id"), folder, batch_id)


def recorded(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every record written so far, one row per (service, id)."""
    return spark.read.parquet(os.path.join(state_dir, "records")).drop("batch_id")


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``handle`` on every micro-batch of ``stream``; with
    ``available_now`` process what has arrived and stop.

    A batch is not cached: it may be a whole history, which would fill the
    executors' memory and disks.  The handlers read its files once or twice
    and derive all else from the new records they wrote.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

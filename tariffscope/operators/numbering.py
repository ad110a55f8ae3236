"""Gaps in the numbering of usage records.

The source numbers each table's records one after another, so a number that never
arrived may be a lost record.  Numbers are dealt to ranges of fixed width, so a
task sees at most ``2 ** BITS`` of them whatever the size of the table.  A range
reports the gaps inside it and hands on only its smallest and largest number; the
next round looks for gaps between ranges in the same way, until one range is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.sources.schemas import SERVICES
from tariffscope.sources.tables import BillingTables

BITS = 16


def _merge(runs: DataFrame, shift: int) -> DataFrame:
    """Sort the runs (``first``, ``last``) of each range of ``2 ** shift`` numbers into one row."""
    # The last round has all runs of a table in one range.
    part = F.shiftright("first", shift) if shift < 64 else F.lit(0).cast("bigint")
    return runs.groupBy("table_name", part.alias("part")).agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))


def _gaps(merged: DataFrame) -> DataFrame:
    n = F.size("runs")
    between = F.zip_with(
        F.slice("runs", F.lit(1), n - 1), F.slice("runs", F.lit(2), n - 1),
        lambda a, b: F.struct((a["last"] + 1).alias("first_missing_id"), (b["first"] - 1).alias("last_missing_id")),
    )
    return merged.select("table_name", F.inline(F.filter(between, lambda g: g["first_missing_id"] <= g["last_missing_id"])))


def missing_ids(ids: DataFrame) -> DataFrame:
    """Longest runs of whole numbers missing between the smallest and largest ``id`` of each ``table_name``."""
    runs = ids.select("table_name", F.col("id").alias("first"), F.col("id").alias("last"))
    found = []
    for shift in range(BITS, 64 + BITS, BITS):
        merged = _merge(runs, shift)
        found.append(_gaps(merged))
        runs = merged.select("table_name", F.col("runs")[0]["first"].alias("first"), F.element_at("runs", -1)["last"].alias("last"))
    gaps = reduce(DataFrame.unionByName, found)
    return gaps.withColumn("missing_count", F.col("last_missing_id") - F.col("first_missing_id") + 1)


def missing_usage_ids(tables: BillingTables) -> DataFrame:
    """Gaps in the ids of calls, data sessions and messages."""
    return missing_ids(reduce(DataFrame.unionByName, [
        tables.feed(service).select(F.lit(service).alias("table_name"), "id") for service in SERVICES
    ]))


MISSING_USAGE_IDS_SQL = """
SELECT table_name, before + 1 AS first_missing_id, id - 1 AS last_missing_id, id - before - 1 AS missing_count
FROM (SELECT table_name, id, lag(id) OVER (PARTITION BY table_name ORDER BY id) AS before
      FROM (SELECT 'calls' AS table_name, id FROM calls UNION SELECT 'internet', id FROM internet
            UNION SELECT 'messages', id FROM messages))
WHERE id - before > 1
"""

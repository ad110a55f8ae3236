"""Running totals over groups of any size.

A window over a whole group puts the group into one task.  Here rows are first
cut into slices by the leading bits of a 64-bit sort key; each slice is summed
by itself, and only the slice totals are summed across the group.  The number
of slices follows the session's shuffle partitions, and the totals do not
depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, group: list[str], key: str, ties: list[str | Column], value: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same ``group``.

    Rows are ordered by ``key``, a non-null bigint spread over its whole range
    (a hash), then by ``ties``.  Rows equal in all of these are interchangeable.
    """
    slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Position of the key in the unsigned range, cut into equal parts.
    part = F.floor((F.col(key) / F.lit(2.0**64) + 0.5) * slices).cast("int")
    sliced = df.withColumn("__slice", part)
    across = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*group, "__slice")
        .agg(F.sum(value).alias("__total"))
        .withColumn("__start", F.coalesce(F.sum("__total").over(across), F.lit(0)))
        .select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(group)], F.col("__slice").alias("__s"), "__start")
    )
    same = F.col("__slice") == F.col("__s")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"__g{i}"))
    within = (
        Window.partitionBy(*group, "__slice").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.withColumn("__before", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(starts, same)
        .withColumn(out, F.col("__start") + F.col("__before"))
        .select(*df.columns, out)
    )

"""Sharding by a k-d tree over metadata.

The documents are split in two at the weighted median of the dimension along
which they spread the widest, then each half again, until a leaf holds no more
than the target number of bytes.  Shards are near equal in bytes, and each
covers a box of the metadata, so a reader can skip shards.

Medians are found without sorting.  A pass sums the bytes of each node in
``BINS`` bins of its widest dimension; the next pass looks only into the bin
that holds the middle.  What is shuffled is one row per task, node and bin.

Rows with equal values are ordered by a hash of their text, so copies of a text
stay together, unless they weigh more than ``TOLERANCE`` of their node: then a
hash of the row deals them to both sides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.running import running_total
from tariffscope.sources.scratch import Scratch

BINS = 2**12
PASSES = 3
TOLERANCE = 0.01
# A dimension is cut into so many steps between a node's least and greatest value.
STEPS = 2**20


def unit_fraction(hash_: Column) -> Column:
    """A 64-bit hash as a number from 0 to 1."""
    return hash_ / F.lit(2.0**64) + 0.5


def _widest_dimensions(points: DataFrame, dimensions: int) -> DataFrame:
    """For each node: total bytes, and number, least value and range of its widest dimension."""
    at = [F.col("at")[i] for i in range(dimensions)]
    everywhere = Window.partitionBy()
    nodes = points.groupBy("node").agg(
        F.sum("size").alias("total"),
        F.array(*map(F.min, at)).alias("low"),
        F.array(*map(F.max, at)).alias("high"),
    )
    # Ranges are compared as shares of the range over all nodes.
    widths = [
        F.struct(
            F.coalesce(
                F.try_divide(
                    F.col("high")[i] - F.col("low")[i],
                    F.max(F.col("high")[i]).over(everywhere) - F.min(F.col("low")[i]).over(everywhere),
                ),
                F.lit(0.0),
            ).alias("width"),
            F.lit(-i).alias("back"),
        )
        for i in range(dimensions)
    ]
    best = -F.array_max(F.array(*widths))["back"]
    return nodes.withColumn("dimension", best).select(
        "node", "total", "dimension",
        F.get("low", F.col("dimension")).alias("least"),
        (F.get("high", F.col("dimension")) - F.get("low", F.col("dimension"))).alias("range"),
    )


def _narrow(points: DataFrame, medians: DataFrame) -> DataFrame:
    """Cut each node's interval around its median down to the bin that holds it."""
    inside = points.join(medians, "node").withColumn(
        "bin", F.floor((_place() - F.col("start")) / F.col("width") * BINS)
    )
    upto = Window.partitionBy("node").orderBy("bin")
    kept = ["total", "dimension", "least", "range", "start", "width", "below"]
    return (
        inside.where(F.col("bin").between(0, BINS - 1))
        .groupBy("node", *kept, "bin")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("upto", F.col("below") + F.sum("bytes").over(upto))
        .where(F.col("upto") * 2 >= F.col("total"))
        .groupBy("node")
        .agg(F.min_by(F.struct(*kept, "bin", "bytes", "upto"), "bin").alias("m"))
        .select(
            "node", "m.total", "m.dimension", "m.least", "m.range",
            (F.col("m.start") + F.col("m.bin") * F.col("m.width") / BINS).alias("start"),
            (F.col("m.width") / BINS).alias("width"),
            (F.col("m.upto") - F.col("m.bytes")).alias("below"),
            F.col("m.bytes").alias("undecided"),
        )
    )


def _place() -> Column:
    """Where a point lies on its node's widest dimension: whole steps, then its text's hash."""
    step = F.coalesce(F.try_divide(F.get("at", F.col("dimension")) - F.col("least"), F.col("range")), F.lit(0.0))
    return F.floor(step * STEPS) + unit_fraction(F.col("text_hash"))


def kd_shards(
    docs: DataFrame, dimensions: list[Column], target_bytes: float, keep: list[str], text: str = "text"
) -> DataFrame:
    """Shard of each document, and its number within the shard.

    Returns the columns ``keep`` with ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``; shards and slots count from 0.  A
    null text has no bytes and checksum 0; a null dimension counts as 0.  Shard
    sizes differ by about ``TOLERANCE`` for each level of the tree, or by one
    document where that is larger.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    points = scratch.keep(
        docs.select(
            *keep,
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.coalesce(F.crc32(text), F.lit(0)).cast("bigint").alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.xxhash64(text, *keep).alias("row_hash"),
            F.array(*[F.coalesce(d.cast("double"), F.lit(0.0)) for d in dimensions]).alias("at"),
            F.lit(0).cast("bigint").alias("node"),
        ),
        "level0",
    )
    total = points.agg(F.sum("size")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(total / target_bytes) - 1e-9)) if total else 0
    for level in range(levels):
        medians = _widest_dimensions(points, len(dimensions)).withColumns(
            {"start": F.lit(0.0), "width": F.lit(2.0 * STEPS), "below": F.lit(0).cast("bigint")}
        )
        for step in range(PASSES):
            medians = scratch.keep(_narrow(points, medians), f"medians{level}_{step}")
        half = F.col("total") / 2 - F.col("below")
        # A light bin goes to one side whole; a heavy one is a text with many copies and is dealt out.
        to_left = F.when(
            F.col("undecided") <= F.col("total") * TOLERANCE, (half * 2 >= F.col("undecided")).cast("double")
        ).otherwise(half / F.col("undecided"))
        bin_ = F.floor((_place() - F.col("start")) / F.col("width"))
        right = (bin_ > 0) | ((bin_ == 0) & (unit_fraction(F.col("row_hash")) >= to_left))
        split = points.join(medians, "node").select(
            *[c for c in points.columns if c != "node"], (F.col("node") * 2 + right.cast("bigint")).alias("node")
        )
        points = scratch.keep(split, f"level{level + 1}")
        scratch.drop(f"level{level}", *[f"medians{level}_{step}" for step in range(PASSES)])
    numbered = running_total(points.withColumn("one", F.lit(1)), ["node"], "row_hash", keep, "one", "slot")
    return numbered.select(
        *keep, "size", "text_crc32", F.col("node").cast("int").alias("shard"), F.col("slot").cast("bigint").alias("slot")
    )

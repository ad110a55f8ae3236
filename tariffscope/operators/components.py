"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.sources.scratch import Scratch


def _toward_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each id to the least id among them.

    With ``both_ways`` only larger neighbours are moved, else only smaller ones
    (each link then runs from the larger to the smaller id).
    """
    pairs = links.select("a", "b")
    if both_ways:
        pairs = pairs.union(links.select("b", "a"))
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = pairs.join(least, "a")
    if both_ways:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``a`` and the least id of its component as ``b``, for every id that isn't itself the least.

    ``links`` has the bigint columns ``a`` and ``b``.  Each round ties neighbours to their
    least neighbour, first the larger and then the smaller ones, until every component is
    a star; the number of rounds grows with the logarithm of its length.  ``name`` marks the
    tables written on the way.
    """
    larger = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = scratch.keep(larger(links).where(F.col("a") != F.col("b")).distinct(), f"{name}0")
    before, round_ = None, 0
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return current
        before, round_ = state, round_ + 1
        current = scratch.keep(_toward_least(_toward_least(current, True), False), f"{name}{round_}")
        scratch.drop(f"{name}{round_ - 1}")

"""Mixing sources to target weights that change over the course of training.

Every source has a target (how many words the mix takes from it) and a ramp:
its weight at the start and at the end of training, straight in between.  The
integral of the ramp is the share of the target that is due by a given time.
A document's place in its source's running total of words is turned into a
training position by inverting that integral; sorting by position gives the
order in which a training run reads the documents, and each document's places in it.

A source whose target is larger than its size is read again from the start, so
a document can be due several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.running import running_total

WORD = r"[^\x20\x09-\x0D]+"
# A source is read at most so often.
MAX_REPEATS = 3
# Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
# Start and end weight of the ramp for each of these weights: light sources fade out, heavy ones come in.
RAMPS = {1: (1.5, 0.5), 2: (1.0, 1.0), 3: (0.5, 1.5)}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(docs: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """One row per source: ``source_size``, ``weight`` and ``target``.

    The targets share the total size by weight.  A source gets at most
    ``MAX_REPEATS`` times its size; what it can't take goes to the others by
    weight.  Null is a source of its own, the last in order.
    """
    in_order = Window.orderBy(F.col(source).asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    totals = (
        docs.groupBy(source)
        .agg(F.sum(size).alias("source_size"))
        .withColumn("weight", F.get(weights, (F.row_number().over(in_order) - 1) % len(WEIGHTS)))
        .withColumn("__most", F.col("source_size") * MAX_REPEATS)
    )
    # Sources fill up in the order of what they can take per unit of weight.
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("__most") / F.col("weight"), F.col(source).asc_nulls_last())
    fuller = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("__most").over(fuller), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    share = F.col("weight") * left / open_weight
    # The first source that is not full sets the level for all after it; later rows would give less.
    level = F.max(F.when(share < F.col("__most"), left / open_weight)).over(everything)
    return totals.select(
        source, "source_size", "weight",
        F.coalesce(F.least(F.col("__most").cast("double"), F.col("weight") * level), F.lit(0.0)).alias("target"),
    )


def due_at(share: Column, start: Column, end: Column) -> Column:
    """Time in [0, 1] by which ``share`` of a target is due, for a ramp from ``start`` to ``end``.

    Solves ``(start * t + (end - start) * t * t / 2) / ((start + end) / 2) = share``.
    """
    wanted = share * (start + end) / 2
    return 2 * wanted / (start + F.sqrt(start * start + 2 * (end - start) * wanted))


def curriculum(
    docs: DataFrame, order_key: str, ties: list[str], source: str = "source", size: str = "size"
) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies``, ``positions`` and ``places`` to ``docs``.

    ``order_key`` is a hash (bigint) that fixes the order within a source,
    ``ties`` are columns that settle equal hashes.  ``positions`` lists when the document is due,
    one entry for each of its ``copies``; it is empty for a document that the
    mix leaves out.  ``places`` numbers the same copies from 0 in the order in which training reads
    all sources.  A copy belongs to the mix if its middle lies before the
    target, so a source misses its target by half a document at most.  Columns of
    ``docs`` that have one of the new names are replaced.
    """
    docs = docs.drop("source_size", "weight", "target", "copies", "positions", "places")
    targets = source_targets(docs, source, size).withColumnRenamed(source, "__source")
    placed = running_total(docs, [source], order_key, ties, size, "__before")
    joined = placed.join(targets, F.col(source).eqNullSafe(F.col("__source")))
    middles = F.transform(
        F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)),
        lambda k: F.col("__before") + k * F.col("source_size") + F.col(size) / 2,
    )
    start = F.element_at(F.create_map(*[F.lit(x) for w, r in RAMPS.items() for x in (w, r[0])]), F.col("weight"))
    end = F.element_at(F.create_map(*[F.lit(x) for w, r in RAMPS.items() for x in (w, r[1])]), F.col("weight"))
    due = joined.withColumns({"__start": start, "__end": end}).withColumn(
        "positions",
        F.transform(
            F.filter(middles, lambda m: m < F.col("target")),
            lambda m: due_at(m / F.col("target"), F.col("__start"), F.col("__end")),
        ),
    )
    due = due.withColumn("copies", F.size("positions")).select(*docs.columns, "source_size", "target", "copies", "positions")
    return with_places(due, order_key, [source, *ties])


def with_places(due: DataFrame, order_key: str, ties: list[str]) -> DataFrame:
    """Add ``places``: the number of each of a document's copies when all copies are sorted by position.

    ``order_key`` and then ``ties`` settle equal positions.  Rows that are equal in all columns share out their places.
    """
    same = due.groupBy(*due.columns).agg(F.count("*").alias("__rows"))
    copies = same.select(
        F.struct(*due.columns).alias("__row"), order_key, *ties, "__rows", F.posexplode_outer("positions").alias("__copy", "__position")
    )
    # Positions spread over [0, 1], as the sort key must over the range of a bigint.  Documents left out count nothing.
    spread = F.coalesce(((F.col("__position") - 0.5) * 2.0**64).cast("bigint"), order_key)
    read = F.when(F.col("__position").isNotNull(), F.col("__rows")).otherwise(0)
    numbered = running_total(
        copies.withColumns({"__spread": spread, "__read": read}), [], "__spread", ["__position", order_key, *ties, "__copy"], "__read", "__place"
    )
    places = F.array_sort(F.collect_list(F.when(F.col("__position").isNotNull(), F.struct("__copy", "__place"))))
    whole = numbered.groupBy("__row", "__rows").agg(places.alias("__places"))
    nth = whole.withColumn("__nth", F.explode(F.sequence(F.lit(0), F.col("__rows").cast("int") - 1)))
    return nth.select("__row.*", F.transform("__places", lambda p: p["__place"] + F.col("__nth")).alias("places"))


def in_training_order(docs: DataFrame) -> DataFrame:
    """One row for each copy of a document, range-sorted by its ``place`` in training."""
    return docs.withColumn("place", F.explode("places")).drop("positions", "places").orderBy("place")

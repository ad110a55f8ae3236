"""A manifest that proves which rows a dataset holds, as a tree of digests.

Every row has a digest.  The digests of each group (say, a source) are put in
order and hashed sixteen at a time, level by level, to the group's own digest; the
groups' digests are hashed the same way to a single root.  Whoever holds the root
can check a row with nothing but the digests beside its path.

A row's rank in its group gives its place at every level: the rank's hexadecimal
digits.  Rows are dealt to blocks of ``16 ** DIGITS`` neighbours, and inside a block
the digits are grouped away one after the other, each time nesting the children in
their parent.  The nested block still holds everything its rows' proofs need, so
these come from transforming and exploding it.  Only the blocks' digests, a row for
each block, go on to the next round, in which they are the rows; a block's own path
is joined to it from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.sources.scratch import Scratch

# Nodes hashed together at each level, and the levels nested in one block.
FAN = 16
DIGITS = 2
BLOCK = FAN**DIGITS
STEPS = "array<struct<left: string, right: string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256 of the values in order, each with its length in bytes; null differs from every value."""
    framed = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*[F.coalesce(v, F.lit("-")) for v in framed]), 256)


def sibling_digest(steps: Column) -> Column:
    """SHA-256 of all digests beside a row's path, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def root_from(digest: Column, steps: Column) -> Column:
    """The root that follows from a row's digest and the digests beside its path."""
    return F.aggregate(steps, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def _ranked(rows: DataFrame, group: str, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """Add ``rank`` (from 0) within ``group`` and the group's ``count``; no group has to fit into a task.

    Rows are sorted across partitions by group and order.  A partition's share of each
    group is counted, and only these counts are summed up across partitions.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = scratch.keep(
        # Rows equal in every key may still be cut between partitions.
        rows.withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(*keys, "tie").sortWithinPartitions(*keys, "tie").drop("tie")
        .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()),
        name,
    )
    parts = placed.groupBy(F.col(group).alias("of"), F.col("part").alias("in")).agg(
        F.min("place").alias("first"), F.count("*").alias("held")
    )
    whole = Window.partitionBy("of")
    before = whole.orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "of", "in", (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("held").over(whole).alias("count"),
    )
    same = F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))
    return placed.join(parts, same).withColumn("rank", F.col("place") + F.col("shift")).drop(
        "of", "in", "part", "place", "shift"
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest nodes (``tree``, ``rank``, ``count``, ``digest``, ``row``) into blocks of neighbours.

    Returns ``tree``, ``block``, ``count``, the block's ``digest`` and its ``children``.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    level = nodes.select(
        "tree", "count", F.floor(F.col("rank") / BLOCK).alias("block"),
        *[(F.floor(F.col("rank") / FAN**i) % FAN).cast("int").alias(d) for i, d in enumerate(digits)],
        F.struct("digest", "row").alias("node"),
    )
    level = level.repartition("tree", "block")
    for i, digit in enumerate(digits):
        together = F.sort_array(F.collect_list(F.struct(digit, "node")))
        parents = level.groupBy("tree", "count", "block", *digits[i + 1 :]).agg(together["node"].alias("children"))
        # A tree that has come down to one node is complete; that node is passed on as it is.
        joined = F.when(F.col("count") > FAN**i, F.sha2(F.array_join("children.digest", ""), 256))
        level = parents.withColumn("digest", F.coalesce(joined, F.col("children")[0]["digest"])).withColumn(
            "node", F.struct("digest", "children")
        )
    return level.select("tree", "block", "count", "digest", "children")


def _with_steps(children: str, hashed: Column) -> Column:
    """Each child with the digests to its left and right, or null where the level adds no hash."""
    digests = F.col(f"{children}.digest")
    text = lambda some: F.array_join(some, "")
    return F.transform(children, lambda child, i: F.struct(
        F.when(hashed, F.struct(
            text(F.slice(digests, F.lit(1), i)).alias("left"), text(F.slice(digests, i + 2, F.lit(FAN))).alias("right")
        )).alias("step"),
        child.alias("node"),
    ))


def _climb(nodes: DataFrame, largest: int, scratch: Scratch, name: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Paths of all nodes: ``tree``, ``rank``, ``digest``, ``row`` and ``up``.

    ``largest`` is the size of the largest tree.  ``finish`` gives ``up`` (``steps``, ``group_digest`` and
    ``root``) to the last node of each tree.
    """
    if largest <= 1:
        return finish(nodes)
    blocks = scratch.keep(_blocks(nodes), name)
    tops = blocks.select(
        "tree", F.col("block").alias("rank"), F.ceil(F.col("count") / BLOCK).alias("count"), "digest",
        F.lit(None).cast("boolean").alias("row"),
    )
    above = _climb(tops, -(-largest // BLOCK), scratch, f"{name}-up", finish)
    above = above.select(F.col("tree").alias("of"), F.col("rank").alias("at"), "up")
    rows = blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    rows = rows.select("tree", "count", "up", "up.steps", F.col("block").alias("rank"), "children")
    for i in reversed(range(DIGITS)):
        child = F.posexplode(_with_steps("children", F.col("count") > FAN**i)).alias("digit", "child")
        rows = rows.select("tree", "count", "up", "steps", "rank", child)
        step = F.array_compact(F.array("child.step"))
        rows = rows.select(
            "tree", "count", "up", F.concat(step, "steps").alias("steps"),
            (F.col("rank") * FAN + F.col("digit")).alias("rank"), "child.node.*",
        )
    return rows.select("tree", "rank", "digest", "row", F.struct("steps", "up.group_digest", "up.root").alias("up"))


def merkle_proofs(rows: DataFrame, group: str, order: list[str], digest: str) -> DataFrame:
    """Prove every row of ``rows``.

    ``digest`` names the column with a row's digest (hexadecimal text, not null), ``group`` the one that the
    first trees are built by, and ``order`` those that set the order within a group.  Nulls
    come first in both orders, and a null group is a group like others.  Rows that agree in ``order`` are
    ordered by digest, so the root doesn't depend on how the rows are stored.

    Returns each row once: ``row`` (all its columns), ``steps`` (the digests beside its path, level by level),
    ``group_digest`` and ``root``.  An empty table has no proofs.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    leaves = scratch.keep(
        rows.select(
            F.col(group).alias("tree"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)],
            F.col(digest).alias("digest"), F.struct("*").alias("row"),
        ),
        "leaves",
    )
    by = [f"order{i}" for i in range(len(order))] + ["digest"]
    placed = _ranked(leaves, "tree", by, scratch, "placed").drop(*by[:-1])
    trees = leaves.groupBy("tree").count().agg(F.max("count"), F.count("*")).first()

    def at_root(nodes: DataFrame) -> DataFrame:
        nothing = F.array().cast(STEPS)
        up = F.struct(nothing.alias("steps"), F.lit(None).cast("string").alias("group_digest"), F.col("digest").alias("root"))
        return nodes.withColumn("up", up)

    def at_group(nodes: DataFrame) -> DataFrame:
        groups = nodes.select(
            F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest", F.struct("tree", "rank", "digest", "row").alias("row")
        )
        found = _climb(
            _ranked(groups, "tree", ["group"], scratch, "groups").drop("group"), trees[1], scratch, "group-blocks", at_root
        )
        up = F.struct("up.steps", F.col("row.digest").alias("group_digest"), "up.root")
        return found.select("row.*", up.alias("up"))

    proofs = _climb(placed, trees[0] or 0, scratch, "blocks", at_group)
    return proofs.select("row", "up.steps", "up.group_digest", "up.root")

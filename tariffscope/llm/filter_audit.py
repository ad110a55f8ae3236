"""How document filters interact: what each one removes in every order they could run in.

Every filter stores a table of the ids that fail it.  Documents start as one
relation of ids; each filter's table then splits it with a left-semi join (the
ids that fail) and a left-anti join (the ids that go on).  After all filters the
relation is divided into classes of documents that fail the same ones.

What a filter finds at some step depends only on which filters ran before it, and
not on their order.  So the survivors, removals, redundant failures and lost labels of
every prefix of every order are sums over whole classes, of which there are at most
two to the number of filters for each part of the corpus.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.sources.scratch import Scratch


def store_failures(flagged: DataFrame, scratch: Scratch, fails: dict[str, Column], key: str = "doc_id") -> dict[str, DataFrame]:
    """One table of failing ids for each filter, all written in one pass over ``flagged``.

    ``fails`` gives each filter's condition; null counts as passing.
    """
    failing = F.explode(F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in fails.items()])))
    ids = scratch.keep(flagged.select(F.col(key).alias("id"), failing.alias("filter")), "failures", by="filter")
    return {name: ids.where(F.col("filter") == name).select("id") for name in fails}


def repeats(docs: DataFrame, digest: str, key: str = "doc_id") -> DataFrame:
    """Ids of documents whose ``digest`` a smaller id has too."""
    first = docs.groupBy(digest).agg(F.min(key).alias("id")).select("id")
    return docs.select(F.col(key).alias("id")).join(first, "id", "left_anti")


def failure_classes(
    docs: DataFrame, failures: dict[str, DataFrame], part: str, labels: dict[str, Column], scratch: Scratch, key: str = "doc_id"
) -> DataFrame:
    """Count documents by ``part`` and by the filters they fail (``failed``, an array of names).

    ``labels`` names conditions whose documents are counted besides ``docs``.  An id that is in no
    failure table fails nothing; ids in a failure table but not in ``docs`` are left out.
    """
    split = docs.select(
        F.col(key).alias("id"), F.col(part).alias("part"), *[c.alias(f"is_{name}") for name, c in labels.items()],
        F.array().cast("array<string>").alias("failed"),
    )
    for name, ids in failures.items():
        # Written after each filter: both joins read it, so the plan would double every time.
        split = scratch.keep(split, f"before-{name}")
        removed = split.join(ids, "id", "left_semi").withColumn("failed", F.concat("failed", F.array(F.lit(name))))
        split = removed.unionByName(split.join(ids, "id", "left_anti"))
    counts = [F.count("*").alias("docs"), *[F.count_if(f"is_{name}").alias(name) for name in labels]]
    return split.groupBy("part", "failed").agg(*counts)


def audit_orders(classes: DataFrame, filters: str, labels: list[str]) -> DataFrame:
    """Figures of each step of each order of ``filters`` (one letter each), for every ``part`` of ``classes``.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and counts: ``kept`` after the step; ``removed``
    by it; ``redundant``, failing its filter but removed earlier; ``unique_fails``, failing no other filter;
    ``<label>_lost``, the removed ones with that label; and ``shapley``, what the filter removes over all orders.
    """
    # Which orders and steps see a filter after the same set of others, so that figures are summed once for each set.
    places: dict[tuple[str, str], list[tuple[str, int]]] = {}
    for order in map("".join, permutations(filters)):
        for i, name in enumerate(order):
            places.setdefault((name, "".join(sorted(order[:i]))), []).append((order, i + 1))
    steps = json.dumps([{"name": n, "earlier": list(e), "seen": [{"filter_order": o, "step": i} for o, i in seen]}
                        for (n, e), seen in places.items()])
    schema = "array<struct<name: string, earlier: array<string>, seen: array<struct<filter_order: string, step: int>>>>"
    fails = F.array_contains("failed", F.col("name"))
    gone = F.arrays_overlap("failed", "earlier")
    total = lambda condition, what="docs": F.coalesce(F.sum(F.when(condition, F.col(what))), F.lit(0))
    # A few thousand rows for each part: every class beside every set of earlier filters.
    figures = (
        classes.select("*", F.inline(F.from_json(F.lit(steps), schema)))
        .groupBy("part", "name", "earlier")
        .agg(
            F.first("seen").alias("seen"),
            total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
            total(fails & (F.size("failed") == 1)).alias("unique_fails"),
            *[total(fails & ~gone, label).alias(f"{label}_lost") for label in labels],
        )
    )
    names = [c for c in figures.columns if c not in ("part", "name", "earlier", "seen")]
    return figures.select("part", "name", F.explode("seen").alias("at"), *names).select(
        "part", "at.*", *names, F.sum("removed").over(Window.partitionBy("part", "name")).alias("shapley")
    )

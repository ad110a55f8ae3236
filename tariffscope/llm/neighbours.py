"""Approximate nearest neighbours by a permutation index.

A few vectors serve as pivots.  Every vector is represented by the order in which
it sees the pivots, nearest first: vectors that lie close together see them in a similar order.
The index posts each vector in the inverted files of its nearest pivots, with the pivot's
place in its order.  A query reads the files of its own nearest pivots, adds up
how far the places differ (Spearman's footrule, with pivots missing from an order placed at its end), and the
vectors with the smallest sums are ranked again by their exact inner product.

The index is cut into blocks of vectors, and the queries into blocks too; each task searches one
block of the index for one block of queries, and the best of all blocks are merged.  Blocks bound
what a task holds, whatever the number of vectors.

Copies of one vector are indexed and searched for once, with the least of their ids, so
they take one place among the vectors that are ranked again.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.sources.scratch import Scratch

# Different vectors that serve as pivots, taken from the first by hash of their id.
PIVOTS = 1024
# Nearest pivots in whose files a vector is posted, and files that a query reads.
POSTED = 64
# Share of each block that is ranked again by exact inner product.
RERANKED = 0.2
RESULT = "query_id bigint, rank int, vec_id bigint, score double"
BLOCK_ROWS = 8192
QUERY_ROWS = 2048


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and all components finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """Numbers of the ``posted`` nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :posted]


class InvertedFiles:
    """A block of the index: for each pivot, which rows are posted there and at which place."""

    def __init__(self, ids: list[np.ndarray], vectors: np.ndarray, pivots: np.ndarray, posted: int):
        self.ids, self.vectors = ids, vectors
        self.least = np.array([own[0] for own in ids])
        order = nearest_pivots(vectors, pivots, posted)
        self.posted = order.shape[1]
        by_pivot = np.argsort(order, axis=None, kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))[:-1]
        self.rows = np.split(by_pivot // self.posted, ends)
        self.places = np.split(by_pivot % self.posted, ends)

    def search(self, query: np.ndarray, order: np.ndarray, k: int, reranked: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best ids and their inner products."""
        rows = np.concatenate([self.rows[pivot] for pivot in order])
        places = np.concatenate([self.places[pivot] for pivot in order])
        own = np.repeat(np.arange(len(order)), [len(self.rows[pivot]) for pivot in order])
        # Footrule distance, less what it is when no pivot is shared; that part is the same for all rows.
        shared = np.abs(places - own) - (self.posted - places) - (self.posted - own)
        distance = np.bincount(rows, shared, len(self.ids)).astype(np.int16)
        size = max(4 * k, math.ceil(reranked * len(self.ids))) + 1
        near = np.argsort(distance, kind="stable")[:size]
        scores = self.vectors[near] @ query
        if len(near) > k:
            # Keep ties at the end, which the exact sums below settle.
            near = near[scores >= np.partition(scores, -k)[-k] - 1e-9]
        exact = (self.vectors[near] * query).sum(axis=1)
        best = np.lexsort((self.least[near], -exact))[:k]
        ids = np.concatenate([self.ids[row] for row in near[best]])
        scores = np.repeat(exact[best], [len(self.ids[row]) for row in near[best]])
        first = np.lexsort((ids, -scores))[:k]
        return ids[first], scores[first]


def nearest(
    vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding",
    pivots: int = PIVOTS, posted: int = POSTED, reranked: float = RERANKED,
    block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The ``k`` nearest other vectors by inner product for each vector where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id.  Rows without an id or with an unusable vector take no part.  An id
    that occurs more than once counts once, with its least vector.  All vectors must have the same length.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    sound = scratch.keep(
        vectors.where(F.col(key).isNotNull() & usable(F.col(vector)))
        .groupBy(F.col(key).cast("bigint").alias("id")).agg(F.min(F.col(vector).cast("array<double>")).alias("vector"))
        .join(vectors.where(is_query).select(F.col(key).cast("bigint").alias("id")).distinct().withColumn("asks", F.lit(True)), "id", "left"),
        "vectors",
    )
    # A query's own id may be among the best, so one more is looked for.
    wanted = k + 1
    same = ["same", "same_too"]
    sound = sound.withColumns({"same": F.xxhash64("vector"), "same_too": F.xxhash64(F.lit(1), "vector")})
    least = sound.withColumn("nth", F.row_number().over(Window.partitionBy(*same).orderBy("id"))).where(F.col("nth") <= wanted)
    asked = sound.where("asks").select(*same, "asks").distinct()
    different = scratch.keep(
        least.groupBy(*same).agg(F.array_sort(F.collect_list("id")).alias("ids"), F.min("vector").alias("vector")).join(asked, same, "left"),
        "different",
    )
    first = different.orderBy(*same).select("vector").limit(pivots).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], RESULT)
    pivot_vectors = np.array([r["vector"] for r in first])
    counts = different.agg(F.count("*").alias("rows"), F.count("asks").alias("queries")).first()
    blocks, query_blocks = math.ceil(counts["rows"] / block_rows), max(1, math.ceil(counts["queries"] / query_rows))
    part = lambda n: F.pmod(F.xxhash64(*same), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = [*same, "ids", "vector"]
    cells = different.select(*columns, F.lit(False).alias("asks"), part(blocks).alias("block"), every(query_blocks).alias("queries")).union(
        different.where("asks").select(*columns, "asks", every(blocks).alias("block"), part(query_blocks).alias("queries"))
    )
    found_type = "same bigint, same_too bigint, vec_id bigint, score double"

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        rows, queries = cell[~cell["asks"]], cell[cell["asks"]]
        found = []
        if len(rows) and len(queries):
            index = InvertedFiles(list(rows["ids"]), np.stack(rows["vector"]), pivot_vectors, posted)
            asked = np.stack(queries["vector"])
            for one, too, query, order in zip(queries["same"], queries["same_too"], asked, nearest_pivots(asked, pivot_vectors, posted)):
                ids, scores = index.search(query, order, wanted, reranked)
                found.append(pd.DataFrame({"same": one, "same_too": too, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"same": [], "same_too": [], "vec_id": [], "score": []})

    best = cells.groupBy("block", "queries").applyInPandas(search, found_type)
    order = Window.partitionBy(*same).orderBy(F.desc("score"), "vec_id")
    merged = best.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= wanted)
    lists = merged.groupBy(*same).agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("id")), 1, k)
    return (
        sound.where("asks").select("id", *same).join(lists, same)
        .select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "b"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score")
    )

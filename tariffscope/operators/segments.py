"""Usage segments: k-means over each subscriber's average monthly usage.

Features per subscriber (over its subscriber-months with a known user and
month, unused services counting as 0): the log of one plus the average
monthly minutes, gigabytes and messages.

The grouping is a stable k-means partition: every subscriber sits in the
segment with the nearest centre (ties to the lower segment number), every
centre is the mean of its members, and segments are numbered by ascending
centre ``f_gb``, then ``f_minutes``.

Plan shape: the features are one aggregation keyed by subscriber, written
once to the job folder so every iteration scans that small table, not the
raw feeds.  Spark ML's k-means|| picks the starting centres; exact Lloyd
steps then run as plain DataFrame passes: the k centres (k rows, the only
data on the driver) are literals in a JVM-side nearest-centre expression,
and the new centres are a k-group aggregation combined map-side.  Every pass
reads the features table afresh, so lineage never grows with the number of
iterations.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.operators.usage import monthly_usage
from tariffscope.sources.tables import BillingTables

FEATURES = ["f_minutes", "f_gb", "f_sms"]


def usage_features(tables: BillingTables) -> DataFrame:
    """user_id and the three log-average features, one row per subscriber."""
    months = monthly_usage(tables).filter(F.col("user_id").isNotNull() & F.col("dt_month").isNotNull())
    known = tables.users.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    months = months.join(known, "user_id", "left_semi")
    per_user = months.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_m"),
        F.sum(F.coalesce(F.col("month_duration"), F.lit(0))).cast("double").alias("_minutes"),
        F.sum(F.coalesce(F.col("month_mb_traffic"), F.lit(0))).cast("double").alias("_mb"),
        F.sum(F.coalesce(F.col("month_sms"), F.lit(0))).cast("double").alias("_sms"),
    )

    def feature(total: str, scale: float = 1.0) -> Column:
        return F.log1p(F.greatest(F.lit(0.0), F.col(total) / F.lit(scale) / F.col("_m")))

    return per_user.select(
        "user_id",
        feature("_minutes").alias("f_minutes"),
        feature("_mb", 1024.0).alias("f_gb"),
        feature("_sms").alias("f_sms"),
    )


def _ordered(centres: list[tuple[float, float, float]]) -> list[tuple[float, float, float]]:
    """Centres in segment order: ascending f_gb, then f_minutes."""
    return sorted(centres, key=lambda c: (c[1], c[0], c[2]))


def nearest(centres: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre, ties to the lower index (JVM-side)."""
    candidates = []
    for i, c in enumerate(centres):
        dist = sum((F.col(f) - F.lit(v)) * (F.col(f) - F.lit(v)) for f, v in zip(FEATURES, c))
        candidates.append(F.struct(dist.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*candidates)).getField("i")


def _distance_to(centres: list[tuple[float, float, float]], segment: Column) -> Column:
    terms = []
    for f_i, f in enumerate(FEATURES):
        coord = F.element_at(F.array(*[F.lit(c[f_i]) for c in centres]), segment + 1)
        terms.append((F.col(f) - coord) * (F.col(f) - coord))
    return terms[0] + terms[1] + terms[2]


def _step(points: DataFrame, centres: list[tuple[float, float, float]],
          before: list[tuple[float, float, float]] | None) -> tuple[dict[int, tuple[float, float, float]], int, float]:
    """In one pass: the means of each centre's points, how many points changed
    segment since the centres ``before``, and the total squared distance."""
    moved = F.lit(1) if before is None else (nearest(centres) != nearest(before)).cast("int")
    rows = (
        points.select(nearest(centres).alias("segment"), moved.alias("_moved"), *FEATURES)
        .withColumn("_d", _distance_to(centres, F.col("segment")))
        .groupBy("segment")
        .agg(*[F.avg(f).alias(f) for f in FEATURES], F.sum("_moved").alias("_moved"), F.sum("_d").alias("_d"))
        .collect()
    )
    means = {r.segment: (r.f_minutes, r.f_gb, r.f_sms) for r in rows}
    return means, sum(r._moved for r in rows), math.fsum(r._d for r in rows)


def _farthest_point(points: DataFrame, centres: list[tuple[float, float, float]],
                    taken: list[tuple[float, float, float]]) -> tuple[float, float, float] | None:
    """The point farthest from its nearest centre that is not already a centre."""
    seg = nearest(centres)
    d = _distance_to(centres, seg)
    row = points.select(*FEATURES, d.alias("_d")).filter(F.col("_d") > 0).orderBy(F.col("_d").desc()).first()
    if row is None:
        return None
    p = (row.f_minutes, row.f_gb, row.f_sms)
    return None if p in taken else p


def lloyd(points: DataFrame, start: list[tuple[float, float, float]]) -> list[tuple[float, float, float]]:
    """Run Lloyd steps from ``start`` until no point changes its segment.

    Each step lowers the total distance; when rounding keeps it from falling
    further, the steps end as well.  A centre left without members moves to the
    point farthest from its nearest centre, so no segment ends empty while there
    are at least as many distinct points as centres.
    """
    centres, before, least = _ordered(start), None, math.inf
    while True:
        means, moved, total = _step(points, centres, before)
        if len(means) < len(centres):
            refill = [means[i] for i in sorted(means)]
            for _ in range(len(centres) - len(means)):
                p = _farthest_point(points, _ordered(refill), refill)
                if p is None:
                    break
                refill.append(p)
            centres, before, least = _ordered(refill), None, math.inf
            continue
        if not moved or total >= least:
            return centres
        centres, before, least = _ordered(list(means.values())), centres, total


def seed_centres(points: DataFrame, k: int, seed: int) -> list[tuple[float, float, float]]:
    """Starting centres from Spark ML's k-means|| (distributed)."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=20).fit(vectors)
    return [tuple(float(x) for x in c) for c in model.clusterCenters()]


def usage_segments(points: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """user_id, segment and the three features for every point."""
    centres = lloyd(points, seed_centres(points, k, seed))
    return points.select("user_id", nearest(centres).cast("int").alias("segment"), *FEATURES)


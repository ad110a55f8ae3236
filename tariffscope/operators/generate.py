"""Reproducible table generation and subscriber sampling.

Tables are generated from ``spark.range`` row indices, so generation is
split across executors like any scan.  Every random choice is a hash draw of
(seed, stream, row key) (:func:`tariffscope.functions.draws.uniform`): the
same seed gives the same rows on any number of partitions, and a task that
is re-run after an executor loss draws the same values again.

Samples of a fixed size take the k rows with the smallest draw, found with
a quantile sketch and an exact pass over a narrow bracket
(:func:`smallest_k`), so no task ever holds more than the bracket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffscope.functions.draws import uniform
from tariffscope.sources.tables import current_subscribers

SKETCH_ACCURACY = 10_000

# The seeding rules for subscribers: cities and plans by row index.
CITIES_BY_REMAINDER = ["Москва", "СПб", "Казань"]
SEED_EPOCH_REG = dt.date(2021, 1, 1)
SEED_EPOCH_CHURN = dt.date(2023, 12, 31)


def smallest_k(df: DataFrame, by: str, k: int, tie: str) -> DataFrame:
    """The ``k`` rows of ``df`` with the smallest ``by`` (ties by ``tie``)."""
    order = [F.col(by).asc(), F.col(tie).asc()]
    n = df.count()
    if k >= n:
        return df
    margin = 2.0 / SKETCH_ACCURACY
    frac = k / n
    lo, hi = df.agg(
        F.percentile_approx(by, [max(0.0, frac - margin), min(1.0, frac + margin)], SKETCH_ACCURACY)
    ).first()[0]
    below = df.filter(F.col(by) < lo)
    need = k - below.count()
    band = df.filter((F.col(by) >= lo) & (F.col(by) <= hi)).orderBy(*order).limit(need)
    return below.unionByName(band)


def generate_subscribers(spark: SparkSession, n: int = 200, num_partitions: int | None = None) -> DataFrame:
    """Subscribers 1..n by the fixed seeding rules; no randomness.

    The last 5% (i > 0.95 n) have churned.
    """
    i = F.col("id")
    rem3 = i % 3
    base = spark.range(1, n + 1, numPartitions=num_partitions)
    return base.select(
        i.alias("user_id"),
        (F.lit(18) + i % 43).cast("int").alias("age"),
        F.when(rem3 == 0, CITIES_BY_REMAINDER[0])
        .when(rem3 == 1, CITIES_BY_REMAINDER[1])
        .otherwise(CITIES_BY_REMAINDER[2])
        .alias("city"),
        F.concat(F.lit("User_"), i.cast("string")).alias("first_name"),
        F.concat(F.lit("Test_"), i.cast("string")).alias("last_name"),
        F.date_add(F.lit(SEED_EPOCH_REG), (i % 730).cast("int")).alias("reg_date"),
        F.when(i * 100 <= F.lit(95 * n), F.lit(None).cast("date"))
        .otherwise(F.date_sub(F.lit(SEED_EPOCH_CHURN), (i % 100).cast("int")))
        .alias("churn_date"),
        F.when(rem3 == 0, "Black").otherwise("Online").alias("tariff"),
    )


def generate_calls(spark: SparkSession, n: int = 3000, callers: int = 140, as_of: dt.date = dt.date(2025, 1, 1),
                   seed: int = 42, num_partitions: int | None = None) -> DataFrame:
    """Calls 1..n of 0.5 to 10.5 minutes over 360 days before ``as_of``."""
    i = F.col("id")
    u_duration = uniform(seed, "call_duration", i)
    u_caller = uniform(seed, "call_caller", i)
    return spark.range(1, n + 1, numPartitions=num_partitions).select(
        i.alias("id"),
        F.date_sub(F.lit(as_of), (i % 360).cast("int")).alias("call_date"),
        F.round(F.lit(0.5) + F.lit(10.0) * u_duration, 2).cast("decimal(12,2)").alias("duration"),
        F.round(F.lit(1.0) + F.lit(float(callers - 1)) * u_caller, 0).cast("bigint").alias("user_id"),
    )


def day_offsets(days: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(days)))


def age_keep_probability(age: Column, young: float = 0.1, middle: float = 0.3, old: float = 0.5) -> Column:
    """The per-band keep probability; null for a null age."""
    return F.when(age < 25, young).when(age <= 45, middle).when(age > 45, old)


def at_most(df: DataFrame, k: int | None, seed: int, stream: str, *keys: str) -> DataFrame:
    """A uniformly random ``k`` of the rows, told apart by ``keys``; all rows if there are fewer or ``k`` is None."""
    if k is None:
        return df
    drawn = df.withColumn("_u", uniform(seed, stream, *keys))
    return smallest_k(drawn, "_u", k, keys[0]).drop("_u")


def generate_messages(users: DataFrame, as_of: dt.date = dt.date(2025, 1, 1), seed: int = 42, days: int = 10,
                      max_users: int | None = 500, max_rows: int | None = 1000) -> DataFrame:
    """Messages of up to ``max_users`` random subscribers over ``days`` days before ``as_of``, each
    user-day kept with the age band's probability, and at most ``max_rows`` of them.  None sets no limit.

    The rows have no ids yet: write them with :func:`place_in_order`, then number the
    written table with :func:`number_places`.
    """
    current = current_subscribers(users, ("age",)).select("user_id", "age")
    pairs = at_most(current, max_users, seed, "message_user", "user_id").select("user_id", "age", day_offsets(days).alias("_day"))
    kept = pairs.filter(uniform(seed, "message_keep", "user_id", "_day") < age_keep_probability(F.col("age")))
    kept = at_most(kept, max_rows, seed, "message_row", "user_id", "_day")
    return kept.select(F.date_sub(F.lit(as_of), F.col("_day")).alias("message_date"), "user_id")


def generate_data_sessions(users: DataFrame, as_of: dt.date = dt.date(2025, 1, 1), seed: int = 42,
                           fraction: float = 0.8, days: int = 10, max_users: int | None = 300) -> DataFrame:
    """One session a day for ``days`` days per sampled subscriber, at most ``max_users`` of them: 10% empty,
    15% of the rest heavy (8000-15000 MB), the others 0-6000 MB.

    The rows have no ids yet, as in :func:`generate_messages`.
    """
    current = current_subscribers(users, ()).select("user_id")
    kept = current.filter(uniform(seed, "session_keep", "user_id") < F.lit(fraction))
    kept = at_most(kept, max_users, seed, "session_user", "user_id")
    pairs = kept.select("user_id", day_offsets(days).alias("_day"))
    u_empty = uniform(seed, "session_empty", "user_id", "_day")
    u_heavy = uniform(seed, "session_heavy", "user_id", "_day")
    u_heavy_mb = uniform(seed, "session_heavy_mb", "user_id", "_day")
    u_mb = uniform(seed, "session_mb", "user_id", "_day")
    mb = (
        F.when(u_empty < 0.1, F.lit(0.0))
        .when(u_heavy < 0.15, F.lit(8000.0) + F.lit(7000.0) * u_heavy_mb)
        .otherwise(F.lit(6000.0) * u_mb)
    )
    return pairs.select(
        F.date_sub(F.lit(as_of), F.col("_day")).alias("session_date"),
        F.round(mb, 2).cast("decimal(12,2)").alias("mb_used"),
        "user_id",
    )


def sample_subscribers_fixed_size(users: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """A uniform random sample of min(k, population) current subscribers."""
    current = current_subscribers(users).withColumn("_u", uniform(seed, "sample_fixed", "user_id"))
    return smallest_k(current, "_u", k, "user_id").drop("_u")


def sample_subscribers_bernoulli(users: DataFrame, p: float = 0.8, seed: int = 42) -> DataFrame:
    """Each current subscriber kept independently with probability ``p``."""
    current = current_subscribers(users)
    return current.filter(uniform(seed, "sample_bernoulli", "user_id") < F.lit(p))


def sample_subscribers_stratified(users: DataFrame, seed: int = 42, young: float = 0.1, middle: float = 0.3,
                                  old: float = 0.5) -> DataFrame:
    """Each current subscriber kept with its age band's probability; a null
    age is never kept."""
    current = current_subscribers(users)
    p = age_keep_probability(F.col("age"), young, middle, old)
    return current.filter(uniform(seed, "sample_stratified", "user_id") < p)


def assign_surrogate_ids(rows: DataFrame, start: int = 1) -> DataFrame:
    """Replace ``id`` with ``start .. start + n - 1``, one per row.

    Each row's position is its partition's offset (a running sum over the
    per-partition row counts, one small row per partition) plus its index
    within the partition.  ``rows`` must be deterministic on re-read (a
    table scan), so that the counting pass and the numbering pass see the
    same partitions.
    """
    tagged = rows.drop("id").withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    numbered = tagged.join(offsets, "_pid")
    index_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    new_id = (F.lit(start) + F.col("_off") + index_in_partition).cast("bigint")
    return numbered.select(new_id.alias("id"), *[c for c in rows.columns if c != "id"])


def place_in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Sort ``rows`` across partitions and add each one's partition and place, for :func:`number_places`."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())


def number_places(placed: DataFrame) -> DataFrame:
    """Number the rows 1, 2, ... in the order of :func:`place_in_order`, whatever partitions it used.

    ``placed`` must be a written table, so that counting and numbering see the same places.
    """
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = placed.join(shifts, "_part").withColumn("id", F.col("_place") + F.col("_shift"))
    return numbered.select("id", *[c for c in placed.columns if c not in ("_part", "_place")])


def _draw_sql(seed: int, stream: str, *keys: str) -> str:
    joined = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return (
        f"(CAST('0x' || substr(md5('{seed}:{stream}:' || {joined}), 1, 13) AS BIGINT) "
        f"/ 4503599627370496.0)"
    )


GENERATE_SUBSCRIBERS_SQL = """
WITH n AS (SELECT count(DISTINCT user_id) AS n FROM users),
r AS (SELECT i FROM n, range(1, n.n + 1) t(i))
SELECT CAST(i AS BIGINT) AS user_id, CAST(18 + i % 43 AS INTEGER) AS age,
       CASE i % 3 WHEN 0 THEN 'Москва' WHEN 1 THEN 'СПб' ELSE 'Казань' END AS city,
       'User_' || CAST(i AS VARCHAR) AS first_name, 'Test_' || CAST(i AS VARCHAR) AS last_name,
       CAST(DATE '2021-01-01' + CAST(i % 730 AS INTEGER) AS DATE) AS reg_date,
       CASE WHEN i * 100 <= 95 * (SELECT n FROM n) THEN NULL
            ELSE CAST(DATE '2023-12-31' - CAST(i % 100 AS INTEGER) AS DATE) END AS churn_date,
       CASE WHEN i % 3 = 0 THEN 'Black' ELSE 'Online' END AS tariff
FROM r
"""

GENERATE_CALLS_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM calls),
r AS (SELECT i FROM n, range(1, n.n + 1) t(i))
SELECT CAST(i AS BIGINT) AS id, CAST(DATE '2025-01-01' - CAST(i % 360 AS INTEGER) AS DATE) AS call_date,
       CAST(round(0.5 + 10.0 * {_draw_sql(42, "call_duration", "i")}, 2) AS DECIMAL(12,2)) AS duration,
       CAST(round(1.0 + 139.0 * {_draw_sql(42, "call_caller", "i")}, 0) AS BIGINT) AS user_id
FROM r
"""

_CURRENT = "SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1"

SAMPLE_SUBSCRIBERS_BERNOULLI_SQL = f"""
SELECT * FROM ({_CURRENT}) WHERE {_draw_sql(42, "sample_bernoulli", "user_id")} < 0.8
"""

SAMPLE_SUBSCRIBERS_STRATIFIED_SQL = f"""
SELECT * FROM ({_CURRENT})
WHERE {_draw_sql(42, "sample_stratified", "user_id")}
      < CASE WHEN age < 25 THEN 0.1 WHEN age <= 45 THEN 0.3 WHEN age > 45 THEN 0.5 END
"""

SAMPLE_SUBSCRIBERS_FIXED_SIZE_SQL = f"""
SELECT user_id, age, city, first_name, last_name, reg_date, churn_date, tariff, updated_at
FROM ({_CURRENT}) ORDER BY {_draw_sql(42, "sample_fixed", "user_id")}, user_id LIMIT 100
"""

"""Churn propensity: the chance that an active subscriber leaves within the
next few months, learned from past churn dates and usage.

Training examples are monthly snapshots.  At each origin month start ``t``,
every subscriber active then (not registered after ``t``, not yet left) gives
one example: its tenure (or that its registration date is missing), age, plan and its usage in the three months
before ``t``; the label says whether it left within ``horizon`` months after
``t``.  Only origins whose whole label window lies before the as-of date are
used, so no label is read from the future.  A logistic regression (Spark ML)
fits the examples; the model then scores the subscribers active at the as-of
date from the same features.  The last usable origin can be held out to
measure the model (area under the ROC curve) by :func:`held_out_auc`.

Plan shape: usage features come from the subscriber-month totals, each
month row fanned out to the three origins it describes (a fixed factor of
three, never a pairing of rows) and summed per (subscriber, origin), so a
busy subscriber is pre-aggregated map-side.  Each subscriber expands to the
origin months it was active in (at most one row per month), and the usage
features join on (subscriber, origin).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.sources.tables import current_subscribers

NUMERIC = ["tenure", "tenure_unknown", "age_years", "active_months", "log_minutes", "log_gb", "log_sms", "months_idle"]
LOOKBACK = 3


def usage_before(months: DataFrame) -> DataFrame:
    """Per (user_id, origin): usage totals over the three months before it,
    from the monthly usage per subscriber."""
    fanned = months.filter(F.col("user_id").isNotNull() & F.col("dt_month").isNotNull()).select(
        "user_id",
        "dt_month",
        F.explode(F.array(*[F.add_months("dt_month", i) for i in range(1, LOOKBACK + 1)])).alias("origin"),
        F.coalesce("month_duration", F.lit(0)).cast("double").alias("_min"),
        F.coalesce("month_mb_traffic", F.lit(0)).cast("double").alias("_mb"),
        F.coalesce("month_sms", F.lit(0)).cast("double").alias("_sms"),
    )
    return fanned.groupBy("user_id", "origin").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.sum("_min").alias("_min"),
        F.sum("_mb").alias("_mb"),
        F.sum("_sms").alias("_sms"),
        F.max("dt_month").alias("_last_active"),
    )


def _log_mean(total: str, scale) -> F.Column:
    """log(1 + monthly mean), 0 without usage; negative corrections floor at 0."""
    return F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col(total) / scale, F.lit(0.0))))


def snapshots(users: DataFrame, months: DataFrame, first_origin: dt.date, last_origin: dt.date,
              horizon: int) -> DataFrame:
    """One example per (active subscriber, origin month start between
    ``first_origin`` and ``last_origin``) with features and label."""
    subs = current_subscribers(users, ("reg_date", "churn_date", "age", "tariff")).filter(
        F.col("user_id").isNotNull()
    ).select(
        "user_id", "reg_date", "churn_date", "age",
        # Plan names vary in case and spacing; an absent plan is a level of its own.
        F.coalesce(F.nullif(F.lower(F.trim("tariff")), F.lit("")), F.lit("(none)")).alias("plan"),
    )
    origins = F.sequence(F.lit(first_origin), F.lit(last_origin), F.expr("INTERVAL 1 MONTH"))
    active = subs.select("*", F.explode(origins).alias("origin")).filter(
        (F.col("reg_date").isNull() | (F.col("reg_date") <= F.col("origin")))
        & (F.col("churn_date").isNull() | (F.col("churn_date") > F.col("origin")))
    )
    usage = usage_before(months)
    rows = active.join(usage, ["user_id", "origin"], "left")
    scale = F.lit(float(LOOKBACK))
    tenure = F.months_between("origin", "reg_date").cast("double")
    label_end = F.add_months("origin", horizon)
    return rows.select(
        "user_id",
        "origin",
        "plan",
        tenure.alias("tenure_months"),
        F.coalesce(tenure, F.lit(0.0)).alias("tenure"),
        tenure.isNull().cast("double").alias("tenure_unknown"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age_years"),
        F.coalesce("active_months", F.lit(0)).cast("double").alias("active_months"),
        _log_mean("_min", scale).alias("log_minutes"),
        _log_mean("_mb", scale * 1024).alias("log_gb"),
        _log_mean("_sms", scale).alias("log_sms"),
        F.coalesce(F.months_between("origin", "_last_active"), F.lit(float(LOOKBACK + 1))).alias("months_idle"),
        (F.col("churn_date").isNotNull() & (F.col("churn_date") <= label_end)).cast("double").alias("label"),
    )


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="plan", outputCol="_plan_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_plan_ix"], outputCols=["_plan_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + ["_plan_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])


def churn_examples(users: DataFrame, months: DataFrame, first_origin: dt.date, as_of: dt.date,
                   horizon: int) -> DataFrame:
    """Labelled snapshots whose label window ends by ``as_of``."""
    return snapshots(users, months, first_origin, _add_months(as_of, -horizon), horizon)


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def held_out_auc(examples: DataFrame, as_of: dt.date, horizon: int) -> float | None:
    """Area under the ROC curve on the last origin, fitted on origins whose
    label window ends before it; None when either side has one class only."""
    test_origin = _add_months(as_of, -horizon)
    train = examples.filter(F.col("origin") <= F.lit(_add_months(test_origin, -horizon)))
    test = examples.filter(F.col("origin") == F.lit(test_origin))
    classes = [r[0] for r in train.select("label").distinct().collect()]
    test_classes = [r[0] for r in test.select("label").distinct().collect()]
    if len(classes) < 2 or len(test_classes) < 2:
        return None
    scored = _pipeline().fit(train).transform(test)
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


def churn_scores(examples: DataFrame, current: DataFrame) -> DataFrame:
    """user_id, plan, tenure (null if unknown) and churn_probability for each row of
    ``current`` (snapshots at the as-of date), from a model fitted on the
    labelled ``examples``."""
    model = _pipeline().fit(examples)
    scored = model.transform(current)
    return scored.select(
        "user_id",
        "plan",
        "tenure_months",
        F.element_at(vector_to_array(F.col("probability")), 2).alias("churn_probability"),
    )

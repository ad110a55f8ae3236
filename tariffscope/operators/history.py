"""The subscriber history: which plan and details each subscriber had from when to when.

Extracts arrive in any order, and an older version can arrive last and split a period
that looked whole.  So the versions themselves are kept, each once, and the periods
are derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.sources.schemas import SUBSCRIBER_COLUMNS

DETAILS = [c for c in SUBSCRIBER_COLUMNS if c != "user_id"]


def subscriber_periods(versions: DataFrame) -> DataFrame:
    """Merge successive versions with the same details into periods.

    A period lasts until the subscriber's next one; the last has no ``valid_to``.  Nulls are equal,
    and text is compared as it is, so a change of case or spaces begins a new period.
    """
    in_time = Window.partitionBy("user_id").orderBy("updated_at")
    details = F.struct(*DETAILS)
    earlier = F.lag(details).over(in_time)
    # The first version has none before it; afterwards equality is null-safe field by field.
    begins = versions.withColumn("_changed", ~details.eqNullSafe(earlier)).where("_changed")
    return begins.select(
        "user_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_time).alias("valid_to"), *DETAILS
    )


SUBSCRIBER_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM users),
begins AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR (age, city, first_name, last_name, reg_date, churn_date, tariff) IS DISTINCT FROM
          (lag(age) OVER w, lag(city) OVER w, lag(first_name) OVER w, lag(last_name) OVER w, lag(reg_date) OVER w,
           lag(churn_date) OVER w, lag(tariff) OVER w))
SELECT user_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       age, city, first_name, last_name, reg_date, churn_date, tariff
FROM begins
"""

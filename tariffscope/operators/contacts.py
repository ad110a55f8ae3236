"""Contacts with customer service beside bills and departures.

* ``bill_shock_effects`` compares the month after a bill above the monthly fee with the month
  after one that isn't.
* ``life_steps`` and ``paths_to_leaving`` find the series of contacts and exceeded allowances
  that come before a departure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.columns import month_start
from tariffscope.functions.text import cleaned
from tariffscope.operators.billing import CURRENT_USERS_SQL, MONTHLY_BILLS_SQL
from tariffscope.sources.tables import current_subscribers, earliest_rows

OVERAGE = "OVERAGE"  # cleaned topics are lower case, so none equals it
STEPS = ["step1", "step2", "step3"]


def first_contacts(contacts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each contact as first delivered."""
    return earliest_rows(contacts.select("contact_id", *columns, "loaded_at"), ["contact_id"]).drop("loaded_at")


def bill_shock_effects(bills: DataFrame, contacts: DataFrame) -> DataFrame:
    """Contacts, ratings and departures in the month after a bill, by plan and by whether it exceeded the fee.

    ``bills`` are bills with their subscriber's ``churn_date``.  Contacts are summed per
    subscriber and month first, so each bill meets one row at most.
    """
    valid = F.when(F.col("rating").between(1, 5), F.col("rating"))
    months = (
        first_contacts(contacts, "user_id", "contact_date", "rating")
        .where("user_id IS NOT NULL AND contact_date IS NOT NULL")
        .groupBy("user_id", month_start("contact_date").alias("next_month"))
        .agg(F.sum(valid).alias("stars"), F.count(valid).alias("rated"))
        .withColumn("contacted", F.lit(True))
    )
    due = bills.where("dt_month IS NOT NULL AND total_cost IS NOT NULL").select(
        "user_id", "tariff", "churn_date",
        (F.col("total_cost") > F.col("rub_monthly_fee")).alias("above_fee"),
        F.add_months("dt_month", 1).alias("next_month"),
    )
    return due.join(months, ["user_id", "next_month"], "left").groupBy("tariff", "above_fee").agg(
        F.count("*").alias("bills"),
        F.count("contacted").alias("contacted"),
        F.count_if(month_start("churn_date") == F.col("next_month")).alias("left_next_month"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
    )


def observed_people(users: DataFrame, first_left: dt.date, last_left: dt.date) -> DataFrame:
    """``user_id``, ``left`` and ``until``: who left between two dates, and who is still there.

    ``until`` is the day up to which a person's steps count: that of leaving, or the day after ``last_left``.
    """
    left = F.col("churn_date").isNotNull()
    return (
        current_subscribers(users, ("churn_date",))
        .where(~left | F.col("churn_date").between(F.lit(first_left), F.lit(last_left)))
        .select("user_id", left.alias("left"), F.coalesce("churn_date", F.lit(last_left + dt.timedelta(1))).alias("until"))
    )


def life_steps(people: DataFrame, bills: DataFrame, contacts: DataFrame, days: int = 90) -> DataFrame:
    """``user_id``, ``left``, ``step`` and ``day``: what each person went through in the last ``days`` days.

    A step is a contact's topic, or ``OVERAGE`` on the first day after a month with an exceeded allowance.
    """
    topics = first_contacts(contacts, "user_id", "contact_date", "topic").where("topic IS NOT NULL")
    # Distinct spellings a day are few, so Python cleans far fewer values than there are contacts.
    topics = topics.select("user_id", F.col("contact_date").alias("day"), F.col("topic").alias("step")).distinct()
    over = bills.where("duration_over > 0 OR gb_traffic_over > 0 OR sms_over > 0").select(
        "user_id", F.add_months("dt_month", 1).alias("day"), F.lit(OVERAGE).alias("step")
    )
    steps = topics.withColumn("step", cleaned("step")).unionByName(over)
    recent = (F.col("day") < F.col("until")) & (F.col("day") >= F.date_sub("until", days))
    return steps.join(people, "user_id").where(recent).select("user_id", "left", "step", "day").distinct()


def paths_to_leaving(steps: DataFrame, leavers: int, stayers: int, least_percent: int = 2) -> DataFrame:
    """Series of one to three steps on rising days that ``least_percent`` of ``leavers`` took.

    Each length extends the frequent paths of the one before by frequent steps, since a path
    is never more frequent than a part of it.  Of a path that a person took several times only
    the earliest end is kept: every continuation of a later one continues it too.  So a person
    has one row for each frequent path.  ``steps`` is read once for each length and should be
    a written table.
    """
    frequent = (F.col("leavers") > 0) & (F.col("leavers") * 100 >= F.lit(leavers * least_percent))
    count = lambda taken, by: (
        taken.groupBy(*by).agg(F.count_if("left").alias("leavers"), F.count_if(~F.col("left")).alias("stayers")).where(frequent)
    )
    firsts = steps.groupBy("user_id", "left", F.col("step").alias("step1")).agg(F.min("day").alias("reached"))
    counted = [count(firsts, STEPS[:1])]
    common = steps.join(counted[0].select(F.col("step1").alias("step")), "step", "left_semi").select("user_id", "step", "day")
    taken = firsts
    for n in (1, 2):
        taken = (
            taken.join(counted[-1].select(*STEPS[:n]), STEPS[:n], "left_semi")
            .join(common, "user_id")
            .where("day > reached")
            .groupBy("user_id", "left", *STEPS[:n], F.col("step").alias(STEPS[n]))
            .agg(F.min("day").alias("reached"))
        )
        counted.append(count(taken, STEPS[: n + 1]))
    paths = counted[0].unionByName(counted[1], True).unionByName(counted[2], True)
    share = lambda part, whole: F.col(part) / F.lit(float(max(whole, 1)))
    lift = F.try_divide(share("leavers", leavers), share("stayers", stayers))
    return paths.select(*STEPS, "leavers", "stayers", lift.alias("lift"))


_FIRST_CONTACTS_SQL = "SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at) = 1"

BILL_SHOCK_EFFECTS_SQL = f"""
WITH bills AS (
    SELECT row_number() OVER () AS bill, b.user_id, b.tariff, total_cost > rub_monthly_fee AS above_fee, churn_date,
           CAST(dt_month + INTERVAL 1 MONTH AS DATE) AS next_month
    FROM ({MONTHLY_BILLS_SQL}) b JOIN ({CURRENT_USERS_SQL}) u ON u.user_id = b.user_id
    WHERE dt_month IS NOT NULL AND total_cost IS NOT NULL
)
SELECT tariff, above_fee, count(DISTINCT bill) AS bills,
       count(DISTINCT bill) FILTER (WHERE contact_id IS NOT NULL) AS contacted,
       count(DISTINCT bill) FILTER (WHERE date_trunc('month', churn_date) = next_month) AS left_next_month,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
FROM bills LEFT JOIN ({_FIRST_CONTACTS_SQL}) c
  ON c.user_id = bills.user_id AND date_trunc('month', contact_date) = next_month
GROUP BY ALL
"""

PATHS_TO_LEAVING_SQL = f"""
WITH people AS (
    SELECT user_id, churn_date IS NOT NULL AS gone, coalesce(churn_date, DATE '2025-02-01') AS until
    FROM ({CURRENT_USERS_SQL}) WHERE churn_date IS NULL OR churn_date BETWEEN DATE '2024-04-01' AND DATE '2025-01-31'
), happened AS (
    SELECT user_id, contact_date AS day, lower(trim(regexp_replace(nfc_normalize(topic), '\\s+', ' ', 'g'))) AS step
    FROM ({_FIRST_CONTACTS_SQL}) WHERE topic IS NOT NULL
    UNION ALL
    SELECT user_id, CAST(dt_month + INTERVAL 1 MONTH AS DATE), '{OVERAGE}'
    FROM ({MONTHLY_BILLS_SQL}) WHERE duration_over > 0 OR gb_traffic_over > 0 OR sms_over > 0
), steps AS MATERIALIZED (
    SELECT user_id, gone, day, step FROM happened JOIN people USING (user_id) WHERE day < until AND day >= until - 90
), paths AS (
    SELECT user_id, gone, step AS step1, NULL AS step2, NULL AS step3 FROM steps
    UNION SELECT a.user_id, a.gone, a.step, b.step, NULL FROM steps a JOIN steps b ON a.user_id = b.user_id AND a.day < b.day
    UNION SELECT a.user_id, a.gone, a.step, b.step, c.step
    FROM steps a JOIN steps b ON a.user_id = b.user_id AND a.day < b.day JOIN steps c ON a.user_id = c.user_id AND b.day < c.day
), sizes AS (SELECT count(*) FILTER (WHERE gone) AS l, count(*) FILTER (WHERE NOT gone) AS s FROM people)
SELECT step1, step2, step3, count(*) FILTER (WHERE gone) AS leavers, count(*) FILTER (WHERE NOT gone) AS stayers,
       (leavers / any_value(l)) / nullif(stayers / any_value(s), 0) AS lift
FROM paths, sizes GROUP BY ALL HAVING leavers > 0 AND leavers * 100 >= 2 * any_value(l)
"""

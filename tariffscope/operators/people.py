"""People who hold or held several subscriptions.

Two records match when their ages differ by at most one year and their names are equal, or
one of the two names differs by a single character.  Records linked by matches are one person.

No pair of records is compared.  Equal records are one node first.  A name with one character
left out is then a meeting point: names that lose a character at the same place and leave the same
rest differ by that character alone, and a name that equals another's rest lacks one character.
Each meeting point holds as many different names as there are letters, at most, so none grows
with the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.text import cleaned
from tariffscope.operators.components import connected_components
from tariffscope.sources.scratch import Scratch
from tariffscope.sources.tables import current_subscribers

IDENTITY = ["age", "first_name", "last_name"]


def identities(users: DataFrame) -> DataFrame:
    """``user_id``, ``age`` and cleaned names of the current records that can match another."""
    current = current_subscribers(users, tuple(IDENTITY)).where("age IS NOT NULL")
    names = current.select("user_id", "age", cleaned("first_name").alias("first_name"), cleaned("last_name").alias("last_name"))
    return names.where("first_name <> '' AND last_name <> ''")


def similar_identities(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between ``node`` ids that join all matching ``nodes``, directly or through others."""
    side = lambda name, other: F.struct(F.lit(name).alias("side"), F.col(other).alias("other"), F.col(name).alias("name"))
    names = nodes.select("node", "age", F.inline(F.array(side("first_name", "last_name"), side("last_name", "first_name"))))
    # Whole names stand at place 0, beside the names that lack a character at one of their places.
    rests = names.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("name")))).withColumn(
        "rest", F.expr("if(at = 0, name, concat(substring(name, 1, at - 1), substring(name, at + 1)))")
    )
    of_age = lambda key, years: Window.partitionBy(*key).orderBy("age").rangeBetween(years, years)
    # One character missing: the whole names that equal a rest, one node for each age.
    place = ["side", "other", "rest"]
    whole = F.when(F.col("at") == 0, F.col("node"))
    missing = rests.select("*", F.array(*[F.min(whole).over(of_age(place, years)) for years in (-1, 0, 1)]).alias("missing"))
    # One character replaced, or equal names: all names at a meeting point match, given their ages.
    point = [*place, "at"]
    least = missing.select(
        "node", "missing", F.min("node").over(of_age(point, 0)).alias("least"), F.min("node").over(of_age(point, -1)).alias("year_before")
    )
    neighbour = F.when(F.col("node") == F.col("least"), F.col("year_before"))
    links = least.select(F.col("node").alias("a"), F.explode(F.concat("missing", F.array("least", neighbour))).alias("b"))
    return links.where("a <> b").distinct()


def same_person_subscriptions(users: DataFrame, scratch: Scratch) -> DataFrame:
    """``user_id``, ``person_id`` (the person's least user id) and their number of ``subscriptions``,
    for each record whose person has at least two."""
    records = scratch.keep(identities(users), "identities")
    nodes = scratch.keep(records.groupBy(*IDENTITY).agg(F.min("user_id").alias("node"), F.count("*").alias("records")), "nodes")
    least = connected_components(similar_identities(nodes), scratch, "people").select(F.col("a").alias("node"), F.col("b").alias("least"))
    people = nodes.join(least, "node", "left").withColumn("person_id", F.coalesce("least", "node"))
    several = people.groupBy("person_id").agg(F.sum("records").alias("subscriptions")).where("subscriptions > 1")
    found = people.join(several, "person_id").select(*IDENTITY, "person_id", "subscriptions")
    return records.join(found, IDENTITY).select("user_id", "person_id", "subscriptions")

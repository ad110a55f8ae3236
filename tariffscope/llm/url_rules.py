"""Filtering URLs by association rules.

A URL is cut into tokens: the words of its host, its path's folders and the names
of its parameters.  FP-growth mines the token combinations that are frequent among labelled
URLs; a combination whose URLs are blocked often enough becomes a rule, unless a
shorter one already says the same.  A new URL is blocked when it holds all tokens of a
rule.  Rules are found through an index from each rule's rarest token, so a URL is
compared with few of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.sources.scratch import Scratch

# Labelled URLs that hold a rule's tokens and are blocked: at least this many, however many are labelled.
MIN_ROWS = 10
MIN_CONFIDENCE = 0.9


def host_of(url: Column) -> Column:
    """Lower-case text between ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the host's end to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Set of tokens.  Numbers are left out, for they name single pages."""
    parts = lambda text, pattern, mark: F.transform(
        F.filter(F.split(text, pattern), lambda t: (t != "") & ~t.rlike("^[0-9]+$")), lambda t: F.concat(F.lit(mark), t)
    )
    query = F.coalesce(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(
        parts(host_of(url), r"[.-]", "host:"),
        parts(F.regexp_replace(path_of(url), r"[0-9]+(\.[a-z]+)?/?$", ""), "/", "folder:"),
        parts(F.regexp_replace(query, r"=[^&]*", ""), "&", "parameter:"),
    ))


def fitting_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """The longest of fixed ``(host, path, verdict)`` rules that fits, as ``struct<rule, verdict>``, or null.

    A rule holds for its host and all subdomains, where the path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        fitting = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def mine_rules(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> DataFrame:
    """Token combinations that mark blocked URLs: ``tokens``, ``confidence``, ``support`` (blocked URLs).

    A token that is a rule by itself is found by counting and takes no part in combinations, which it would
    only lengthen.  Of tokens that stand in exactly the same URLs the first by name takes part.  So a long
    path that blocked URLs share doesn't multiply the combinations.  These are mined among the blocked
    URLs and then counted among the others.

    Rows without a URL or a label teach nothing.  Without labelled rows there are no rules.
    """
    known = labelled.where(F.col(url).isNotNull() & F.col(blocked).isNotNull())
    rows = Scratch(labelled.sparkSession, "url-rules").keep(
        known.select(url_tokens(F.col(url)).alias("tokens"), F.col(blocked).alias("blocked"), F.monotonically_increasing_id().alias("row")), "labelled"
    )
    enough = (F.col("support") >= MIN_ROWS) & (F.col("confidence") >= MIN_CONFIDENCE)
    counts = rows.select(F.explode("tokens").alias("token"), "blocked", "row").groupBy("token").agg(
        F.count_if("blocked").alias("support"), F.count("*").alias("all"), F.bit_xor(F.xxhash64("row")).alias("where")
    ).withColumn("confidence", F.col("support") / F.col("all"))
    single = counts.where(enough).select(F.array("token").alias("tokens"), "confidence", "support")
    weak = counts.where((F.col("support") >= MIN_ROWS) & ~enough).groupBy("where", "all").agg(F.min("token").alias("token")).select("token")
    baskets = (
        rows.where("blocked").select("row", F.explode("tokens").alias("token")).join(weak, "token")
        .groupBy("row").agg(F.collect_list("token").alias("items"))
    )
    # Half a row less, so that rounding doesn't ask for one more.
    support = min(1.0, (MIN_ROWS - 0.5) / max(baskets.count(), 1))
    frequent = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    together = frequent.where((F.size("items") > 1) & (F.col("freq") >= MIN_ROWS)).select(F.array_sort("items").alias("tokens"), "freq")
    allowed = rows.where("NOT blocked").select("tokens", F.explode("tokens").alias("token")).withColumnRenamed("tokens", "held")
    spared = (
        allowed.join(rule_index(together.select("tokens")), "token").where(F.size(F.array_except("tokens", "held")) == 0)
        .groupBy("tokens").agg(F.count("*").alias("spared"))
    )
    share = F.col("freq") / (F.col("freq") + F.coalesce("spared", F.lit(0)))
    combined = together.join(spared, "tokens", "left").select("tokens", share.alias("confidence"), F.col("freq").alias("support"))
    return single.unionByName(combined.where(enough))


def without_longer(rules: DataFrame) -> DataFrame:
    """Drop each rule that holds all tokens of a shorter one."""
    single = rules.select(F.explode("tokens").alias("token"), "tokens")
    shorter = rule_index(rules).select("token", F.col("tokens").alias("fewer"))
    covered = (
        single.join(shorter, "token")
        .where((F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0))
        .select("tokens").distinct()
    )
    return rules.join(covered, "tokens", "left_anti")


def rule_index(rules: DataFrame) -> DataFrame:
    """The rules, each under that of its tokens (``token``) which the fewest rules hold."""
    single = rules.select(F.explode("tokens").alias("token"), "tokens")
    counts = single.groupBy("token").count()
    rarest = single.join(counts, "token").groupBy("tokens").agg(F.min(F.struct("count", "token"))["token"].alias("token"))
    return rules.join(rarest, "tokens")


def apply_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``blocked_by``: the tokens of the most confident rule that a URL fulfils, else null.

    Every row of ``pages`` is returned once; a null URL fulfils no rule.
    A column named ``blocked_by`` is replaced.
    """
    index = rule_index(rules).select(F.col("token").alias("__token"), F.col("tokens").alias("__rule"), "confidence")
    row = F.struct(*[F.col(c) for c in pages.columns if c != "blocked_by"])
    tokens = pages.select(
        F.monotonically_increasing_id().alias("__row"), row.alias("__page"), F.coalesce(url_tokens(F.col(url)), F.array()).alias("__tokens")
    )
    looked_up = tokens.select("*", F.explode_outer("__tokens").alias("__token")).join(index, "__token", "left")
    hit = F.when(F.size(F.array_except("__rule", "__tokens")) == 0, F.struct("confidence", "__rule"))
    best = looked_up.groupBy("__row").agg(F.first("__page").alias("__page"), F.max(hit).alias("__hit"))
    return best.select("__page.*", F.col("__hit.__rule").alias("blocked_by"))

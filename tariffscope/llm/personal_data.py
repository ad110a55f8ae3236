"""Finding and redacting personal data in texts.

Exact rules find e-mail addresses, IP addresses, payment cards and phone
numbers that are written in full.  Broad generators propose further spans that
may overlap: digit groups, words around an ``@``, and long keys.  Boosted trees
score each proposal by its format and by the text around it, and proposals over
the threshold of their kind are added.  Keys that name themselves are always added.

The trees learn forms that the exact rules miss, next to every proposal of the corpus.  Confirmed numbers and keys are written in
other ways, and numbers, addresses and keys of known forms are made up, all between words of the
corpus; dates, versions, coordinates, code names and the like are the counterexamples.  The corpus's own
unconfirmed proposals are neither, for some are personal data.  Every fourth form is left out of the trees and sets the
thresholds, so that these hold for forms the trees have not seen.  The fitted trees
become a column expression, so scoring needs no shuffle.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact rules in the order of their kinds.  Possessive quantifiers keep long runs linear.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Broad generators, and the kind that their spans count as.
GENERATORS = {
    "email": (
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]\x20?[aA][tT]\x20?[\])]\x20?[A-Za-z0-9-]++"
        r"(?:(?:\.|\x20?[\[(]\x20?[dD][oO][tT]\x20?[\])]\x20?)[A-Za-z0-9-]++)++|(?<![^\s@])[^\s@]++@[^\s@]*[^\s@.,;:!?)>\"']"
    ),
    "card": r"(?<![0-9])(?:[0-9]{13,19}+|(?:[0-9]{4}[\x20./-]{1,3}){3}[0-9]{4}|3[0-9]{3}[\x20./-]{1,3}[0-9]{6}[\x20./-]{1,3}[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])[(+]?[0-9][0-9()./\x20-]{5,22}[0-9](?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9/+_-])[A-Za-z0-9/+_-]{16,}+",
}
# What a text holds if a rule matches it, and if a generator's match is a proposal.
RULE_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
GENERATOR_NEEDS = {"email": r"@|[\[(]\x20?[aA][tT]\x20?[\])]", "card": "[0-9]", "phone": "[0-9]", "secret": "[0-9]"}
KINDS = ["email", "ip", "card", "phone", "secret"]
# Keys that name themselves, by their prefix or by the word before them.
KEY_FORMAT = r"^(AKIA|ASIA|ghp_|sk-)"
KEY_WORD = r"(?i)(password|passwd|secret|token|api_?key)\W{1,4}$"
PHONE_WORD = r"(?i)(phone|tel|telefon|teléfono|téléphone|call|fax|mobile|mobil|móvil|handy)\W{1,3}$"
CONTEXT = 16
# Every proposal of the corpus is a place for examples.  Few places take every form so many times each;
# where there are more than ``FULL_PLACES``, they share the forms out, at least one example each.
REPEATS = 3
FULL_PLACES = 100
# Examples that the trees read in one task.
TASK_EXAMPLES = 100_000
TREES = 12
DEPTH = 5
# Least share of personal data among the held-out examples that a threshold accepts.
PRECISION = 0.9
# Place of the card's check among the features.
CHECKED = 11
# Forms that the exact rules miss: ``#`` stands for a digit, ``%`` for one from 2 to 9, ``~`` for a letter and ``^`` for a capital.
PERSONAL_FORMS = {
    "phone": [
        "(%##) %##-####", "(%##)%##-####", "%##-%##-####", "%##.%##.####", "%## %## ####", "1-%##-%##-####", "1 (%##) %##-####",
        "0## #######", "0### #######", "0###-#######", "0###/#######", "(0##) #######", "0##########", "0# ## ## ## ##", "0#.##.##.##.##",
        "0## #### ####", "(0##) #### ####", "### ## ## ##", "00## ## #######", "00## ### ### ###",
        "phone ##########", "tel. ########", "call ###-####", "Tel: ### ####", "fax #########",
    ],
    "email": [
        "~~~~.~~~~~@~~~ü~~~~.de", "~~~@~~é~~.fr", "~~~~~~##@~~~~ñ~~~~~.com", "~~~~~~~@~~~.~~ö~~~.org", "~~~~[at]~~~~~~~.com", "~~~.~~~~~ (at) ~~~~~.org",
        "~~~~~~ [at] ~~~~~~~~ [dot] com", "~~~##(at)~~~~(dot)net",
    ],
}
OTHER_FORMS = [
    "20##-0#-1#", "20##-0#-1# 1#", "1#.0#.20##", "1#.0#.20## 1#.##", "20##-0#-1# 1#.##", "0#.0#.19##", "1#/0#/20##", "0#/1#/20##", "20##/0#/1#", "20##.0#.1#", "20##0#1#", "19##-20##", "19## - 20##", "(19##-20##)",
    "# ### ###", "## ### ###", "### ### ###", "#.###.###", "###.###.###", "#######", "########", "#########", "##########", "############",
    "#.######", "##.#######", "0.########", "978-#-##-######-#", "978-#-####-####-#", "978##########", "################", "#### #### #### ####", "####.####.####.####",
    "~~~~@~~~~", "~~~@localhost", "~~~~~@~~~~~##", "##@##", "~~~~~@~~~~:/~~~~/~~~", "@~~~~~@~~~~",
    "~~~~~/~~~~~~~~/~~~~~~#", "~~~~~/20##/~~~~~~-~~~~~~~~-~~~~", "~~~~~~~-##-~~~-~~~~-~~~-~~~~", "~~~_20##0#1#_######", "~~~~~~~~~~~~~~~~~##", "20##-0#-1#-~~~~~~-~~~~~", "~~~/~~~~~/~~~/~~~~~~#/~~~~-~~~~~~~~",
    "#00-#00-#000", "#00-#00-##00", "1##-1##-1###", "##-## ##-##", "###-### ###-###", "#0-#0-#0 #00", "###-###, ###-###",
    "##.#.##.####", "#.##.#.####", "#.#.##.##", "##.##.##.####", "#.#.####.#####", "##.#.#-###", "#.#.#.# #.#.#.#",
    "##.#### #.####", "##.#### #.#### #####", "##.##### ##.#####", "##.#### -##.####", "#.### #.### #.###", "0.### 0.### 0.###", "###.## ###.## ###.##",
    "^~~~~~~~^~~~~~~~~^~~~~^~~~~~~^~~~#", "^~~~~~20##^~~~~~~~~~^~~~~~~##", "~~~^~~~^~~~~~~^~^~#~", "^~~~~~~^~~~~~~~##", "^~~^~~~~~~~~~~^~~~~~#^~~~~~",
    "~~~~~~~_~~~~~_~~~~_~#", "~~~~~~-#-##-#-~~~~~-~~~##", "~~~~~~~~~-~~~~~~~-####", "^^^^_^^^^^^_^^^^^^#", "~~~~~~~~#~~~~~~~~~~", "^~~~~~~~~~#-^~~~~~~~~",
]
SPAN = "array<struct<kind:string,start:int,end:int>>"


def matches(text: Column, pattern: str, needed: str) -> Column:
    """Leftmost matches of ``pattern`` that don't overlap: ``array<struct<start,end,value>>``.

    ``needed`` is found quickly, and only texts that hold it are searched for ``pattern``.
    """
    plain = F.translate(text, "\x01\x02", "\x03\x03")
    # Spark evaluates an argument of ``aggregate`` wherever it is named, so the pieces are named once.
    pieces = F.split(F.regexp_replace(plain, f"({pattern})", "\x01$1\x02"), "\x01")
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def add(done: Column, piece: Column) -> Column:
        """Each piece but the first starts with a match, which ends at a mark."""
        matched = piece.contains("\x02")
        value = F.substring_index(piece, "\x02", 1)
        found = F.struct(done["at"].alias("start"), (done["at"] + F.length(value)).alias("end"), value.alias("value"))
        return F.struct(
            (done["at"] + F.length(piece) - matched.cast("int")).alias("at"),
            F.when(matched, F.concat(done["found"], F.array(found))).otherwise(done["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(needed), F.aggregate(pieces, start, add, lambda done: done["found"])).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Check digit of a payment card number given as digits."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(number), at, F.lit(1)).cast("int") * (2 - at % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def confirmed(kind: str, value: Column) -> Column:
    """Whether a match of a rule holds up."""
    if kind == "ip":
        number = lambda part: F.ltrim(part, F.lit("0"))
        return F.forall(F.split(value, r"\."), lambda p: (F.length(number(p)) <= 3) & (F.coalesce(number(p).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        count = F.length(digits(value))
        return F.when(count.between(13, 19), passes_luhn(digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def rule_spans(text: Column) -> Column:
    """Spans that the exact rules find, by kind and then by start."""
    found = [
        F.transform(
            F.filter(matches(text, pattern, RULE_NEEDS[kind]), lambda m: confirmed(kind, m["value"])),
            lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")),
        )
        for kind, pattern in RULES.items()
    ]
    return F.when(text.rlike("[0-9@]"), F.concat(*found)).otherwise(F.expr(f"cast(array() as {SPAN})")).cast(SPAN)


def overlaps(spans: Column, one: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < one["end"]) & (one["start"] < s["end"]))


def features(value: Column, before: Column, after: Column) -> Column:
    """Format of a proposal and of the text next to it, as numbers."""
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    flag = lambda test: test.cast("double")
    checked = F.when(F.length(digits(value)).between(13, 19), passes_luhn(digits(value))).otherwise(F.lit(False))
    return F.array(
        F.length(value).cast("double"), count("[0-9]"), count("[A-Z]"), count("[a-z]"), count(r"[.]"), count(r"[\x20-]"),
        count("[()]"), flag(value.rlike(r"^\(?0")), count("@"), flag(value.rlike(r"@[\p{L}\p{N}.-]+\.\p{L}{2,}$")),
        flag(value.rlike(r"(?i)[\[(]\x20?at\x20?[\])]")), flag(checked), count("[0-9][A-Za-z]"), count("[/_]"), flag(value.rlike(r"^\(?(19|20)[0-9]{2}([^0-9]|$)|[^0-9](19|20)[0-9]{2}\)?$")),
        flag(value.rlike("[0-9]{4}$")), F.length(F.regexp_extract(value, "^[^0-9]*([0-9]*)", 1)).cast("double"),
        count("[a-z]{4,}"), count("[0-9]+"), count("00"), flag(value.rlike(r"^(1\D)?\D?[2-9][0-9]{2}\D{1,2}[2-9][0-9]{2}\D[0-9]{4}$")),
        flag(before.rlike(PHONE_WORD)), flag(before.rlike(r"[0-9]\W*$")), flag(after.rlike(r"^\W*[0-9]")),
    )


def proposals(text: Column, spans: Column) -> Column:
    """Spans of the broad generators, with features, the text around them and whether a rule confirms them."""
    def propose(kind: str, m: Column) -> Column:
        before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
        after = F.substring(text, m["end"] + 1, F.lit(CONTEXT))
        known = overlaps(spans, m)
        if kind == "secret":
            known = m["value"].rlike(KEY_FORMAT) | before.rlike(KEY_WORD)
        # Only phone numbers start with a zero.
        long = (F.length(digits(m["value"])) >= 13) & ~m["value"].rlike(r"^\(?0")
        named = F.when(long, "card").otherwise(kind) if kind == "phone" else F.lit(kind)
        return F.struct(
            named.alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            features(m["value"], before, after).alias("features"), known.alias("known"),
            F.substring(m["value"], 1, 64).alias("value"), before.alias("before"), after.alias("after"),
        )

    return F.array_distinct(F.concat(*[
        F.transform(
            F.filter(matches(text, pattern, GENERATOR_NEEDS[kind]), lambda m: m["value"].rlike(r"[0-9@]|(?i:[\[(]\x20?at\x20?[\])])")), lambda m: propose(kind, m)
        )
        for kind, pattern in GENERATORS.items()
    ]))


def written(form: str, numbers: Column) -> Column:
    """``form`` with its marks replaced by digits and letters drawn from ``numbers``, a text of digits."""
    parts, at = [], 1
    for part in re.findall(r"#+|~+|%+|\^+|[^#~%^]+", form):
        drawn = F.substring(numbers, (at - 1) % 60 + 1, len(part))
        marks = {
            "#": drawn, "%": F.translate(drawn, "01", "58"), "~": F.translate(drawn, "123456789", "enairtosl"),
            "^": F.translate(drawn, "123456789", "SPFBTACMD"),
        }
        parts.append(marks.get(part[0], F.lit(part)))
        at += len(part) * (part[0] in marks)
    return F.concat(*parts)


def made_examples(places: DataFrame) -> DataFrame:
    """Examples that no exact rule finds: ``kind``, ``features``, ``label`` (1 for personal data) and ``test`` (of a form that is held out).

    ``places`` has distinct proposals of the corpus, and each gets an example.  Confirmed phone numbers and keys lend
    their own digits and letters.
    """
    drawn = F.sha2(F.concat_ws(" ", "value", "before", "after", "nth"), 256)
    own = F.when(F.col("known") & (F.col("kind") == "phone") & (F.col("nth") == 0), F.reverse(F.translate(digits(F.col("value")), "0", "7"))).otherwise("")
    numbers = F.concat(own, F.translate(drawn, "0abcdef", "7123456"))
    example = lambda kind, label, lead, value: F.struct(
        F.lit(kind).alias("wanted"), F.lit(label).alias("label"), F.lit(lead).alias("lead"), value.alias("made")
    )
    made = [example("", 0.0, "", written(form, numbers)) for form in OTHER_FORMS]
    for kind, forms in PERSONAL_FORMS.items():
        for form in forms:
            lead = re.match(r"(?:[A-Za-z]+[.:]? )?", form)[0] if kind == "phone" else ""
            made.append(example(kind, 1.0, lead, written(form[len(lead):], numbers)))
    body = F.concat(F.lit("4"), F.substring("numbers", 1, 14))
    card = F.concat(body, F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")), lambda d: passes_luhn(F.concat(body, d)))[0])
    for mark in (".", "  ", " - ", "/"):
        made.append(example("card", 1.0, "", F.array_join(F.array(*[F.substring(card, i, 4) for i in (1, 5, 9, 13)]), mark)))
    made.append(example("card", 1.0, "", F.concat(card, F.lit(" "), F.substring("numbers", 20, 2))))
    mixed = F.translate(F.base64(F.unhex(drawn)), "+/=", "")
    keys = [F.substring(drawn, 1, 40), F.substring(drawn, 1, 32), F.substring(drawn, 1, 18), drawn, F.substring(mixed, 1, 40), F.substring(mixed, 1, 24), F.upper(F.substring(mixed, 1, 20))]
    keys.append(F.when(F.col("known") & (F.col("kind") == "secret"), F.regexp_replace("value", KEY_FORMAT, "")).otherwise(F.substring(mixed, 1, 32)))
    made += [example("secret", 1.0, "", key) for key in keys]
    # Forms of a kind stand together, so every fourth leaves none without.
    made = [e.withField("test", F.lit(i % 4 == 3)) for i, e in enumerate(made)]
    choices = REPEATS * len(made)
    each = min(choices, -(-choices * FULL_PLACES // max(places.count(), 1)))
    first = F.xxhash64("value", "before", "after", "kind")
    chosen = F.explode(F.transform(F.sequence(F.lit(0), F.lit(each - 1)), lambda k: F.pmod(F.pmod(first, F.lit(choices)) + k, F.lit(choices))))
    form = F.floor(F.col("choice") / REPEATS)
    texts = (
        places.withColumn("choice", chosen).withColumn("nth", (F.col("choice") % REPEATS).cast("int")).withColumn("numbers", numbers)
        .select("before", "after", F.explode(F.array(F.coalesce(*[F.when(form == i, e) for i, e in enumerate(made)]))).alias("e"))
        .select("before", "after", "e.*")
        .select("wanted", "label", "test", "made", F.concat("before", "lead").alias("lead"), F.concat("before", "lead", "made", "after").alias("text"))
    )
    start = F.length("lead")
    fits = (F.col("p.start") < start + F.length("made")) & (F.col("p.end") > start)
    exact = (F.col("p.start") == start) & (F.col("p.kind") == F.col("wanted"))
    # A made-up number can happen to be a valid card.
    other = (F.col("label") == 0) & ((F.col("p.kind") != "card") | ~passes_luhn(digits(F.col("p.value"))))
    return (
        propose_spans(texts).select("wanted", "label", "test", "lead", "made", "rule_spans", F.explode("proposals").alias("p"))
        .where(fits & ~F.col("p.known") & ~overlaps(F.col("rule_spans"), F.col("p")) & (other | exact))
        .select("p.kind", "p.features", "label", "test")
    )


@dataclass(frozen=True)
class ProposalModel:
    """Trees as ``(weight, nested splits)`` and the least score of each kind that is accepted."""

    trees: list = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, values: Column) -> Column:
        return reduce(lambda total, tree: total + tree[0] * _tree_value(tree[1], values), self.trees, F.lit(0.0))


def _tree_value(tree: float | tuple, values: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, split, low, high = tree
    return F.when(values[feature] <= split, _tree_value(low, values)).otherwise(_tree_value(high, values))


def _read_tree(lines: list[str]) -> float | tuple:
    """Nested ``(feature, split, low, high)`` from a fitted tree's description."""
    line = lines.pop(0)
    if "Predict" in line:
        return float(line.split(":")[1])
    feature, split = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    lines.pop(0)  # the matching Else
    return int(feature), float(split), low, _read_tree(lines)


def learn_proposals(found: DataFrame, column: str = "proposals") -> ProposalModel:
    """Fit trees and thresholds on examples placed in the texts of ``found``.

    Without a proposal there is nothing to judge, and nothing is learned.
    """
    seen = found.select(F.explode(column).alias("p")).select("p.*").drop("start", "end").distinct()
    examples = made_examples(seen).persist()
    # Tasks and their order depend on the examples alone, so that learning again gives the same trees.
    tasks = 1 + examples.count() // TASK_EXAMPLES
    rows = examples.repartition(tasks, "features").sortWithinPartitions("features", "kind", "label", "test")
    rows = rows.withColumn("vector", array_to_vector("features")).persist()
    tests = F.col("test")
    two_labels = rows.where(~tests).select("label").distinct().count() == 2
    examples.unpersist()
    if not two_labels:
        rows.unpersist()
        return ProposalModel()
    fitted = GBTClassifier(featuresCol="vector", maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=10, stepSize=0.5, seed=1).fit(rows.where(~tests))
    trees = [
        (float(weight), _read_tree([x for x in tree.toDebugString.split("\n")[1:] if x.strip()]))
        for weight, tree in zip(fitted.treeWeights, fitted.trees)
    ]
    score = F.round(ProposalModel(trees).score(F.col("features")), 2)
    counts = rows.where(tests).groupBy("kind", score.alias("score")).agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    thresholds: dict[str, float] = {}
    between: dict[str, float] = {}
    totals: dict[str, tuple[float, int]] = {}
    for row in sorted(counts.collect(), key=lambda r: -r["score"]):
        right, all_ = totals.get(row["kind"], (0.0, 0))
        totals[row["kind"]] = right, all_ = right + row["right"], all_ + row["all"]
        if right >= PRECISION * all_ and 2 * row["right"] > row["all"]:
            thresholds[row["kind"]] = row["score"]
            between.pop(row["kind"], None)
        elif row["kind"] in thresholds:
            # Halfway to the next score, for new texts differ a little from the examples.
            between.setdefault(row["kind"], (thresholds[row["kind"]] + row["score"]) / 2)
    rows.unpersist()
    # A score below 0 means that the trees lean to ordinary text.
    return ProposalModel(trees, {kind: max(0.0, least) for kind, least in (thresholds | between).items()})


def propose_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``rule_spans`` and ``proposals``; a null text has none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    with_rules = docs.withColumn("rule_spans", rule_spans(whole))
    return with_rules.withColumn("proposals", proposals(whole, F.col("rule_spans")))


def select_spans(found: DataFrame, model: ProposalModel) -> DataFrame:
    """Replace ``proposals`` by ``spans``: the rules' spans and the accepted proposals.

    An accepted proposal must not overlap a rule's span; of those that overlap each
    other the one with the best score stays, then the first.  Spans are ordered by kind, then by start.
    """
    def scored(p: Column) -> Column:
        limit = F.lit(float("inf"))
        for kind, threshold in model.thresholds.items():
            limit = F.when(p["kind"] == kind, F.lit(threshold)).otherwise(limit)
        certain = (p["kind"] == "secret") & p["known"]
        # A key has letters; a card's number is grouped like one, and its check digit is right.
        card = p["value"].rlike(f"^(?:{GENERATORS['card']})$") & (p["features"][CHECKED] == 1)
        possible = F.when(p["kind"] == "secret", p["value"].rlike("[A-Za-z]")).otherwise((p["kind"] != "card") | card)
        score = F.when(certain, float("inf")).otherwise(F.round(model.score(p["features"]), 2))
        return F.struct(
            p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"), score.alias("score"), (certain | (score >= limit) & possible).alias("good")
        )

    def beaten(p: Column, others: Column) -> Column:
        better = lambda o: (o["score"] > p["score"]) | ((o["score"] == p["score"]) & (o["start"] < p["start"]))
        tied = lambda o: (o["score"] == p["score"]) & (o["start"] == p["start"]) & (o["kind"] < p["kind"])
        return F.exists(others, lambda o: (o["start"] < p["end"]) & (p["start"] < o["end"]) & (better(o) | tied(o)))

    free = F.filter("proposals", lambda p: ~overlaps(F.col("rule_spans"), p))
    with_scores = found.withColumn("__good", F.filter(F.transform(free, scored), lambda p: p["good"]))
    added = F.filter("__good", lambda p: ~beaten(p, F.col("__good")))
    ranks = F.array(*map(F.lit, KINDS))
    every = F.concat("rule_spans", F.transform(added, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))))
    ordered = F.array_sort(F.transform(every, lambda s: F.struct(F.array_position(ranks, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return with_scores.withColumn("spans", spans).drop("__good", "proposals")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; a null text stays null."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], F.array(between, mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(in_order, start, add, rest)).otherwise(text)

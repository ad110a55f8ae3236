"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs under
``base_dir`` and returns one result for all their rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.llm.curriculum import curriculum, word_count
from tariffscope.llm.filter_audit import audit_orders, failure_classes, repeats, store_failures
from tariffscope.llm.language import identify_language, learn_samples
from tariffscope.llm.licences import find_licences
from tariffscope.llm.manifest import digest_of, merkle_proofs, root_from, sibling_digest
from tariffscope.llm.near_copies import Similarity, near_copies
from tariffscope.llm.neighbours import nearest
from tariffscope.llm.personal_data import RULES, learn_proposals, propose_spans, select_spans
from tariffscope.llm.pieces import encode_pieces, read_model
from tariffscope.llm.quality import add_quality, learn_likeness
from tariffscope.llm.shards import kd_shards
from tariffscope.llm.toxicity import learn_toxicity, toxicity
from tariffscope.llm.url_rules import apply_rules, fitting_rule, host_of, mine_rules, path_of, without_longer
from tariffscope.sources.scratch import Scratch
from tariffscope.sources.tables import table_path

SHARDS = 8


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_model(spark: SparkSession, folder: str | None = None) -> bytes:
    """The merge-type model in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return read_model(spark, f"{folder or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def held_out() -> Column:
    """A quarter of the documents, chosen by id, that no language sample is taken from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    samples = learn_samples(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, each with documents alike in length, lines and script."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    total = docs.agg(F.sum(size + 1)).first()[0] or 1
    lines = F.length("text") - F.length(F.translate("text", "\n", ""))
    wide = F.try_divide(size - F.length("text"), size)
    shards = kd_shards(docs, [F.log1p(size), F.log1p(lines), wide], total / SHARDS, ["doc_id"])
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's piece ids, and digest of the text they decode to."""
    model = tokenizer_model(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, and when.

    Documents come in the order in which training first reads them; those it leaves out are last.
    """
    docs = read_table(spark, base_dir, "documents")
    sized = Scratch(spark, "mix").keep(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key")),
        "sized",
    )
    mix = curriculum(sized, "key", ["doc_id", "size"])
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "positions", "places"
    ).orderBy(F.get("places", F.lit(0)).asc_nulls_last(), "doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed quality measures of every document, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("trusted"))
    judged = add_quality(docs, learn_likeness(docs, labels))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("alike")).alias("kept"), "likeness",
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts of those the exact rules find."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = Scratch(spark, "personal-data").keep(propose_spans(docs).drop("text"), "proposals")
    chosen = select_spans(found, learn_proposals(found))
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("bigint")
    return chosen.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in RULES],
        F.sha2(span_list(F.col("rule_spans")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document and where they stand."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_licences(docs)
    return found.select(
        "doc_id", F.array_sort(F.array_distinct(F.col("notices.licence"))).alias("licences"), "notices"
    )


# Fixed rules for pages: host, start of the path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by the fixed rules, else by rules mined from labels.

    A page shows the document whose number ends its path; a document labelled
    as toxic or of low quality makes the page an example to block.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    labels = read_table(spark, base_dir, "labels")
    shown = F.regexp_extract(path_of(F.col("url")), r"([0-9]{1,18})(\.[a-z]+)?/?$", 1).try_cast("bigint")
    labelled = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id").select(
        "url", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked")
    )
    judged = apply_rules(pages, without_longer(mine_rules(labelled)))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    fixed = fitting_rule(F.col("host"), F.col("path"), PAGE_RULES)
    mined = F.when(F.col("blocked_by").isNotNull(), "block").otherwise("allow")
    return judged.withColumns({"host": host, "path": path}).withColumn("fixed", fixed).select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce(F.col("fixed.verdict"), mined).alias("verdict"), "blocked_by",
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = near_copies(docs, Similarity(words=3, percent=90))
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A manifest of all documents: each one's digest, its source's and the root, and a test of the proofs.

    For the test, the capital letters A to Z of every fifth document are made small.  Its proof must then
    lead to another root, unless it has no such letter.
    """
    docs = read_table(spark, base_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.translate("text", capitals, capitals.lower())
    digest = lambda text: digest_of(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(chosen, digest(altered)).alias("altered"))
    proofs = merkle_proofs(leaves, "source", ["doc_id"], "leaf")
    proofs = proofs.withColumn("folded_root", root_from(F.coalesce("row.altered", "row.leaf"), F.col("steps")))
    return proofs.select(
        "row.doc_id", "row.leaf", F.col("group_digest").alias("subroot"), "root",
        sibling_digest(F.col("steps")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five simple filters remove from each language's documents, in each order they could run in.

    A: fewer than 100 words; B: under 80 % of the words differ; C: over 10 % capital letters A to Z;
    D: a symbol of ``#$%&*|``; E: the text of a smaller id.
    """
    scratch = Scratch(spark, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    measured = read_table(spark, base_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
        F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), lambda w: w != "").alias("words"),
    )
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]", ""))
    measured = measured.select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"), F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"), capitals.alias("n_capitals"), F.length("text").alias("n_chars"),
        F.col("text").rlike("[#$%&*|]").alias("has_symbol"),
    )
    docs = scratch.keep(measured, "measured")
    failures = store_failures(docs, scratch, {
        "A": F.col("n_words") < 100, "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_chars"), "D": F.col("has_symbol"),
    })
    failures["E"] = repeats(docs, "digest")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality", "toxic")
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    classes = failure_classes(docs.join(labels, "doc_id", "left"), failures, "part", marks, scratch)
    return audit_orders(scratch.keep(classes, "classes"), "ABCDE", list(marks))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    model = learn_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

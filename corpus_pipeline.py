"""From raw documents to token ids for training, in five steps.

Each step takes ``(spark, docs, base_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``.  ``run`` writes every step's result and reads it
again, so a step can be repeated alone.  An empty table passes through every step.
Columns beyond those of the documents table are carried along unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.llm.curriculum import curriculum, in_training_order, word_count
from tariffscope.llm.jobs import read_table, tokenizer_model
from tariffscope.llm.language import identify_language, learn_samples
from tariffscope.llm.near_copies import near_copies
from tariffscope.llm.personal_data import learn_proposals, propose_spans, redacted, select_spans
from tariffscope.llm.pieces import encode_pieces
from tariffscope.llm.workers import small_batches
from tariffscope.sources.scratch import Scratch


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose language is clear, and fill in ``lang`` where it is missing.

    Documents without a letter, and those that fit two languages equally well, are dropped.
    """
    small_batches(spark)
    names = ("__lang", "__margin", "__clear")
    found = identify_language(docs, learn_samples(docs), out=names).where("__clear")
    return found.withColumn("lang", F.coalesce("lang", "__lang")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies.

    Rows are told apart by id and text together, so documents that share an id or have none
    are compared like all others.  Of rows that agree in both one stays.
    """
    small_batches(spark)
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = near_copies(keyed, key="__key").select(F.col("__key"), "component").distinct()
    ids = keyed.select("__key", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__key"))["__key"]
    kept = groups.join(ids, "__key").groupBy("component").agg(first.alias("__key")).select("__key")
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count ``n_chars`` anew."""
    proposed = propose_spans(docs.select(F.struct("*").alias("doc"), "text")).drop("text")
    proposed = Scratch(spark, "redaction").keep(proposed, "proposals")
    found = select_spans(proposed.withColumn("text", F.col("doc.text")), learn_proposals(proposed))
    clean = found.select("doc.*", redacted(F.col("text"), F.col("spans")).alias("__clean"))
    return clean.withColumns({"text": F.col("__clean"), "n_chars": F.length("__clean").cast("bigint")}).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target, in training order.

    Rows that agree in id, source and text are placed together.
    """
    units = Scratch(spark, "mixing").keep(
        docs.groupBy("doc_id", "source", F.xxhash64("text").alias("hash"))
        .agg((F.first(word_count(F.col("text"))) * F.count("*")).alias("size"))
        .withColumn("key", F.xxhash64("doc_id", "hash")),
        "units",
    )
    mix = curriculum(units, "key", ["doc_id", "hash"]).where("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"))
    same = (
        F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source"))
        & (F.xxhash64("doc.text") == F.col("hash"))
    )
    return in_training_order(rows.join(mix, same)).select("doc.*")


def row_order(docs: DataFrame) -> Column:
    """Number that rises in the order in which the rows of ``docs`` were written.

    Spark reads written files by size, so their names and the rows' places in them give the order.
    A table that isn't read from files has its rows in order already.
    """
    try:
        docs.select("_metadata.file_name", "_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    number = lambda pattern: F.coalesce(F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("bigint"), F.lit(0))
    # A task may write several files, numbered after the c.
    return F.shiftleft(number(r"^part-(\d+)"), 44) + F.shiftleft(number(r"-c(\d+)"), 32) + F.col("_metadata.row_index")


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every text, and whether they decode to exactly that text.

    Sorting by ``place`` gives the order of ``docs``, in which a training run reads them.
    """
    small_batches(spark)
    coded = encode_pieces(docs.withColumn("place", row_order(docs)), tokenizer_model(spark))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("place", "doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("personal data", without_personal_data),
    ("mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all steps to the documents under ``base_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, base_dir), f"step{i}")
        scratch.drop(f"step{i - 1}")
    return docs

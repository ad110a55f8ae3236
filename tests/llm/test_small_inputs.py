"""Every corpus operator and pipeline step on rows with nulls, ties, repeats and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tariffscope.llm import curriculum, language, licences, near_copies, neighbours, personal_data, pieces, quality, shards, url_rules
from tariffscope.llm.jobs import tokenizer_model

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ENGLISH = "the cat sat on the mat and looked at the other cat with some interest "
GERMAN = "der Hund liegt auf dem Boden und schaut die andere Katze mit etwas Interesse an "
# Texts made up for the tests.
ROWS = [
    (1, ENGLISH * 3, "en", "a", 10), (2, ENGLISH * 3, "en", "a", 10), (2, ENGLISH * 3, "en", "a", 10),
    (3, GERMAN * 3, "de", "b", 10), (4, None, "de", None, None), (5, "", None, "b", 0), (6, "12 34 ?!", "en", None, 8),
    (None, GERMAN + "und mehr", None, "c", 3), (7, "write to ann@example.com \n now " * 50, "en", "c", 9), (8, "x" * 200_000, None, "a", 1),
]
CLASHES = ["score", "size", "target", "copies", "positions", "ids", "decoded", "spans", "proposals", "digest", "hash", "key", "component", "notices", "likeness"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS).withColumns({c: F.lit(c) for c in CLASHES})


OPERATORS = {
    "language": lambda d: language.identify_language(d, language.learn_samples(d)),
    "licences": licences.find_licences,
    "quality": lambda d: quality.add_quality(d, quality.learn_likeness(d, d.select("doc_id", F.lit(True).alias("trusted")).distinct())),
    "near copies": near_copies.near_copies,
    "personal data": lambda d: personal_data.select_spans(personal_data.propose_spans(d), personal_data.ProposalModel()),
    "pieces": lambda d: pieces.encode_pieces(d, tokenizer_model(d.sparkSession)),
    "shards": lambda d: shards.kd_shards(d, [F.length("text")], 1000, ["doc_id"]),
    "mixing": lambda d: curriculum.curriculum(
        d.withColumns({"order": F.xxhash64("text"), "words": curriculum.word_count(F.col("text"))}), "order", ["doc_id"], size="words"
    ),
    "URLs": lambda d: url_rules.apply_rules(
        d.withColumn("url", F.concat(F.lit("http://a.net/"), "source")),
        url_rules.mine_rules(d.select(F.concat(F.lit("http://a.net/"), "source").alias("url"), (F.col("lang") == "en").alias("blocked"))),
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_each_row_once(docs, name):
    assert len(OPERATORS[name](docs).collect()) == len(ROWS)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_steps_take_odd_and_empty_tables(spark, docs):
    for table in (docs, docs.limit(0)):
        for i, (name, step) in enumerate(corpus_pipeline.STAGES):
            found = step(spark, table, "")
            if i < len(corpus_pipeline.STAGES) - 1:
                assert found.columns == table.columns, name
            found.collect()


def test_steps_keep_the_right_documents(spark):
    docs = spark.createDataFrame(ROWS, DOCUMENTS)
    clear = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert {1, 2, 3, 7} <= clear and not clear & {4, 5, 6}
    single = [r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(i for i in single if i) == [1, 3, 4, 5, 6, 7, 8] and single.count(None) == 1
    clean = {r.doc_id: r.text for r in corpus_pipeline.without_personal_data(spark, docs, "").collect()}
    assert "ann@" not in clean[7] and "<email>" in clean[7] and clean[1] == ENGLISH * 3 and clean[4] is None


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (None, [1.0, 1.0]), (6, [1.0, 0.0]), (6, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(vectors, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 1.0), (6, 1.0), (1, 0.5)]
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") == 0, 20).collect() == []


def test_documents_are_told_apart_by_id_and_text(spark):
    # Two documents share an id, and two copies have none.
    rows = [(1, ENGLISH * 3), (1, GERMAN * 3), (2, ENGLISH * 3), (None, "one two three four five"), (None, "one two three four five")]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, ENGLISH * 3), (1, GERMAN * 3), (0, "one two three four five")])


def test_token_ids_keep_the_training_order(spark, scratch_dir):
    # Later files are larger, and Spark reads the largest first.
    docs = spark.range(0, 400, 1, 4).select(
        F.col("id").alias("doc_id"), F.expr("repeat(sha2(string(id), 256), int(id / 10) + 1)").alias("text"),
        F.lit("en").alias("lang"), F.lit("a").alias("source"), F.lit(1).cast("bigint").alias("n_chars"),
    )
    docs.write.option("maxRecordsPerFile", 60).parquet(f"{scratch_dir}/mixed")
    written = spark.read.parquet(f"{scratch_dir}/mixed")
    assert [r.doc_id for r in written.select("doc_id").collect()] != list(range(400))
    found = corpus_pipeline.token_ids(spark, written, "").orderBy("place").select("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(400))

"""Toxicity scores on held-out texts, misspelt words and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tariffscope.llm import jobs, toxicity
from tests.conftest import data_dir

# Sentences and insults made up for the test.
PLAIN = "the weather was fine so we walked along the river and talked about work books and food".split()
INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def texts(rng: random.Random, n: int, insults: list[str]) -> list[str]:
    made = []
    for _ in range(n):
        words = rng.choices(PLAIN, k=rng.randint(5, 300))
        if insults:
            words[rng.randrange(len(words))] = rng.choice(insults)
        made.append(" ".join(words))
    return made


@pytest.fixture(scope="module")
def model():
    rng = random.Random(3)
    sample = texts(rng, 150, []) + texts(rng, 150, INSULTS)
    return toxicity.train(sample, np.repeat([0, 1], 150), share=0.2)


def test_one_insult_is_found_in_a_text_of_any_length(model):
    rng = random.Random(4)
    assert (model.scores(texts(rng, 200, [])) < 0.3).all()
    assert (model.scores(texts(rng, 200, INSULTS)) >= 0.3).all()
    long = rng.choices(PLAIN, k=50_000)
    assert model.scores([" ".join(long)])[0] < 0.3 <= model.scores([" ".join(long + ["blockhead"])])[0]


def test_misspelt_words_are_found(model):
    assert (model.scores([f"we walked along the {w} and talked" for w in ("blokhead", "Nincompoops!", "sc0undrel", "blockheaded")]) >= 0.3).all()


def test_scores_do_not_depend_on_the_batch(model):
    rows = texts(random.Random(5), 30, INSULTS) + ["", " \n", "a", "blockhead", "🙂"]
    assert np.allclose(model.scores(rows), [model.scores([t])[0] for t in rows], atol=1e-6)
    assert model.scores(["", "  "]).tolist() == [0.2, 0.2] and len(model.scores([])) == 0


def test_odd_tables(spark):
    rng = random.Random(6)
    copies = [("we walked along the river today", 0)] * 2000
    rows = [(t, 0) for t in texts(rng, 80, [])] + [(t, 1) for t in texts(rng, 80, INSULTS)] + copies + [(None, 1), ("", 0), ("odd", 7), ("odd", None)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, toxic int")
    docs = table.drop("toxic")
    learned = toxicity.learn_toxicity(docs, table)
    found = table.limit(0).select(toxicity.toxicity(learned)).collect(), table.select("toxic", toxicity.toxicity(learned).alias("score"), "text").collect()
    assert found[0] == [] and len(found[1]) == len(rows)
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in found[1] if r.text and r.toxic in (0, 1))
    nothing = toxicity.learn_toxicity(docs.limit(0), table)
    assert {r[0] for r in table.select(toxicity.toxicity(nothing)).collect() if r[0] > 0.01} == set()


def test_held_out_documents(spark):
    base = data_dir("sf0.1")
    found = jobs.document_toxicity(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] > 0.95 * (counts[0, 0] + counts.get((0, 1), 0))

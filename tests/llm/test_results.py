"""Corpus operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tariffscope.llm import jobs, language, licences, near_copies, neighbours, personal_data, pieces, quality, url_rules
from tariffscope.llm.curriculum import curriculum, source_targets
from tariffscope.llm.near_copies import Similarity
from tests.conftest import data_dir


def test_pieces_equal_the_library(spark):
    model = jobs.tokenizer_model(spark)
    library, table = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTable(model)
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzetaoin   ▁éñ日🙂\n\t.,ABC019"
    texts = ["", " ", "▁", "  two  spaces ", "<s> <0x0A>", "a" * 5000, " " * 100 + "日" + " " * 33]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(5000)]
    for text in texts:
        assert table.encode(text) == library.encode(text)
        assert table.decode(library.encode(text)) == library.decode(library.encode(text))


def brute_components(docs: dict[int, str], similarity: Similarity) -> dict[int, int]:
    sets = {}
    for i, text in docs.items():
        words = (text or "").lower().split()
        n = min(similarity.words, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in docs}
    for _ in docs:
        before = dict(group)
        for a in docs:
            for b in docs:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= similarity.percent * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


@pytest.mark.parametrize("block", [2000, 5])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "LEAF", 3)
    rng = random.Random(2)
    base = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (2, 12, 40, 41, 90)]
    docs = {}
    for i in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
        docs[i] = " ".join(words)
    table = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")
    for similarity in (Similarity(3, 90), Similarity(5, 80)):
        found = {r.doc_id: r.component for r in near_copies.near_copies(table, similarity).collect()}
        assert found == brute_components(docs, similarity)


def test_rules_find_the_same_spans_as_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    # Addresses and numbers made up for the test.
    texts = ["a@b.c_d@e.f x@y .@a.b", "1.2.3.4.5.6.7.8 001.002.3.4", "🙂 +1 (23) 456-78-90- +1", "", "a." * 20_000, "1" * 20_000]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in personal_data.propose_spans(table).collect():
        wanted = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, row.text) if k != "phone" or len(re.sub(r"\D", "", m.group())) in range(9, 16)]
        assert [tuple(s) for s in row.rule_spans if s.kind != "card"] == wanted
    cards = spark.createDataFrame([("4111 1111-1111 1111 and 4111111111111112",)], "text string")
    assert [tuple(s) for s in personal_data.propose_spans(cards).first().rule_spans] == [("card", 0, 19)]


def test_matches_are_found_in_one_search_of_texts_that_can_hold_them(spark):
    # Made-up texts, some with the marks that the search itself sets.
    texts = ["", "no number", "12", "12 345", "a12,3b45", "\x01 12\x02\x01 3", "ü12é 𝄞 34", "7\n89", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = table.select("text", personal_data.matches(F.coalesce("text", F.lit("")), "[0-9]++", "[0-9]").alias("m"))
    for row in found.collect():
        plain = [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", row.text or "")]
        assert [tuple(m) for m in row.m] == plain
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_texts_that_lack_what_a_pattern_needs_hold_no_proposal(spark):
    # Made-up addresses, numbers and keys, each the only one in its text.
    texts = ["write to ann@example.org", "ann [at] example.org", "ann(AT)example(dot)org", "from 10.1.2.3", "4111 1111 1111 1111", "+49 170 1234567", "(0170) 1234567", "abcdefghijklmnop1", "abcdefghijklmnopq"]
    kinds = [({s.kind for s in r.rule_spans}, {p.kind for p in r.proposals}) for r in personal_data.propose_spans(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert kinds == [
        ({"email"}, {"email"}), (set(), {"email"}), (set(), {"email"}), ({"ip"}, {"phone"}), ({"card"}, {"card"}), ({"phone"}, {"phone"}), (set(), {"phone"}), (set(), {"secret"}), (set(), set()),
    ]


def test_personal_data_that_the_rules_miss_is_learned(spark):
    # Numbers, addresses and keys made up for the test; the first form is common in the texts.
    wanted = {
        "Reach us at (212) 555-0147 today": ["(212) 555-0147"], "ruf an: 030 1234567 oder": ["030 1234567"],
        "card 4111.1111.1111.1111 ok": ["4111.1111.1111.1111"], "write anna@münchen.de soon": ["anna@münchen.de"],
        "key 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b here": ["9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"],
        "on 2024-03-17 we met": [], "costs 1 250 000 euros": [], "see articles/2024/spring-cleaning-tips for": [],
    }
    texts = [*wanted, *(f"Reach us at (212) 555-{n} today" for n in range(1000, 1600))]
    found = personal_data.propose_spans(spark.createDataFrame([(t,) for t in texts], "text string")).persist()
    chosen = personal_data.select_spans(found, personal_data.learn_proposals(found)).where(F.col("text").isin(*wanted))
    assert {r.text: [r.text[s.start : s.end] for s in r.spans] for r in chosen.collect()} == wanted


def test_every_proposal_is_a_place_for_examples(spark, monkeypatch):
    # Numbers made up for the test.
    texts = spark.createDataFrame([(f"Reach us at (212) 555-{n} today",) for n in range(1000, 1300)], "text string")
    places, make = [], personal_data.made_examples
    monkeypatch.setattr(personal_data, "made_examples", lambda found: places.append(found.count()) or make(found))
    assert personal_data.learn_proposals(personal_data.propose_spans(texts)).trees and places == [300]


def test_all_trusted_documents_are_counted(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "good").otherwise("bad").alias("text"))
    labels = docs.select("doc_id", (F.col("text") == "good").alias("trusted"))
    counted = docs.where("text = 'good' AND pmod(xxhash64('tests', doc_id), 4) <> 0").count()
    ratios = quality.learn_likeness(docs, labels).ratios
    assert ratios.min() == pytest.approx(np.log(quality.PRIOR / (counted / 2 + quality.PRIOR)))


def test_low_percentile_equals_the_exact_one(spark):
    values = np.random.default_rng(6).normal(size=3000)
    table = spark.createDataFrame([(float(v),) for v in values], "value double")
    assert quality.low_percentile(table, "value", 0.002) == pytest.approx(np.percentile(values, 0.2))
    assert quality.low_percentile(table.limit(0), "value", 0.002) is None


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 30))]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert quality.repeated_words(quality.word_hashes(" ".join(words))) == len(covered)


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = jobs.read_table(spark, folder, "documents").where("lang is not null and length(text) > 40").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_neighbours_reach_nine_tenths_of_the_exact_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10, block_rows=250, query_rows=10).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and hits / 300 >= 0.9


def test_many_copies_of_a_vector_hide_no_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10, block_rows=450, query_rows=20).collect()
    hits = 0
    for q in range(0, 900, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        own = {r.vec_id for r in found if r.query_id == q}
        assert q not in own and len(own) == 10
        hits += len(set(np.lexsort((np.arange(900), -scores))[:10]) & own)
    assert hits / 450 >= 0.9


def test_shards_are_even_and_numbered_without_gaps(spark):
    rows = jobs.document_shards(spark, data_dir("sf0.01")).groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")
    ).collect()
    sizes = [r.bytes for r in rows]
    assert len(rows) == 8 and all(r.last + 1 == r.slots for r in rows)
    assert max(sizes) < 1.2 * min(sizes)


def test_mix_meets_its_targets(spark):
    # One source is too small for its share and is read three times.
    rows = [(i, s, 10) for i, s in enumerate(["a"] * 300 + ["b"] * 20 + ["c"] * 100 + [None] * 80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint").withColumn("order", F.xxhash64("doc_id"))
    targets = {r.source: r.target for r in source_targets(docs).collect()}
    assert targets["b"] == 600 and sum(targets.values()) == pytest.approx(5000)
    mix = curriculum(docs, "order", ["doc_id"]).collect()
    for source, target in targets.items():
        own = [r for r in mix if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= 10
        assert all(0 <= p <= 1 for r in own for p in r.positions)


def test_copies_are_numbered_in_the_order_of_training(spark):
    # Two rows are equal in every column, and one source is read three times.
    rows = [(i, s, 1 + i % 7) for i, s in enumerate(["a"] * 150 + ["b"] * 20 + [None] * 40)] + [(0, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint").withColumn("order", F.xxhash64("doc_id"))
    mix = curriculum(docs, "order", ["doc_id"]).collect()
    assert len(mix) == len(rows) and all(len(r.places) == len(r.positions) == r.copies for r in mix)
    read = sorted((place, position) for r in mix for place, position in zip(r.places, r.positions))
    assert [place for place, _ in read] == list(range(len(read))) and read == sorted(read, key=lambda p: p[1])


def test_documents_come_in_the_order_of_training(spark):
    first = [r.places[0] for r in jobs.document_mix(spark, data_dir("sf0.001")).collect() if r.places]
    assert first and first == sorted(first)


def test_notices_are_found_among_other_lines(spark):
    text = "Some prose here.\nreleased under the  MIT license\nMore prose that is under no license at all."
    found = licences.find_licences(spark.createDataFrame([(text,)], "text string")).first().notices
    assert [(n.line, n.licence) for n in found] == [(2, "MIT")]


def test_wrapped_embedded_and_full_notices_are_found(spark):
    prose = "Some words about nothing in particular that go on for a while.\n" * 30
    header = "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in\n# compliance with the License.\n"
    texts = {
        prose + header + prose: [(31, "Apache-2.0")],
        prose + "This tool, which many people use, was released under the MIT License some years ago by its makers.\n": [(31, "MIT")],
        **{prose + licences.full_texts()[name][0] + prose: name for name in ("MIT", "BSD-3-Clause", "GPL-3.0")},
        prose: [],
    }
    found = licences.find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in found:
        notices, wanted = [(n.line, n.licence) for n in row.notices], texts[row.text]
        assert wanted in {name for _, name in notices} if isinstance(wanted, str) else notices == wanted


def test_mined_rules_block_what_their_tokens_name(spark):
    rows = [(f"http://{'win' if i % 3 == 0 else 'news'}.example.org/p/{i}", i % 3 == 0) for i in range(90)]
    rules = url_rules.without_longer(url_rules.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean")))
    pages = spark.createDataFrame([("https://win.other.net/7",), ("https://news.other.net/7",), (None,)], "url string")
    assert {r.url: r.blocked_by for r in url_rules.apply_rules(pages, rules).collect()} == {
        "https://win.other.net/7": ["host:win"], "https://news.other.net/7": None, None: None,
    }


def test_rules_need_as_many_urls_at_every_size(spark):
    # Ten blocked pages among 20,000; only all four of their tokens together tell them from the others.
    words = ["a", "b", "c", "d"]
    rows = [(f"http://{'.'.join(words)}/{i}", True) for i in range(10)]
    rows += [(f"http://{'.'.join(w for w in words if w != words[i % 4])}/{i}", False) for i in range(20_000)]
    rules = url_rules.without_longer(url_rules.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean")))
    assert [r.tokens for r in rules.collect()] == [[f"host:{w}" for w in words]]
    few = spark.createDataFrame(rows[:9], "url string, blocked boolean")
    assert url_rules.mine_rules(few).collect() == []


def test_shared_long_paths_do_not_multiply_rules(spark):
    # Ten blocked URLs share thirty folders; another thirty also lead to allowed pages.
    deep = "/".join(f"f{i}" for i in range(30))
    mixed = "/".join(f"g{i}" for i in range(30))
    rows = [(f"http://a.net/{deep}/{i}", True) for i in range(10)] + [(f"http://b.org/{mixed}/x/{i}", True) for i in range(20)]
    rows += [(f"http://b.org/{mixed}/{i}", False) for i in range(30)] + [(f"http://c.org/x/{i}", False) for i in range(30)]
    rules = url_rules.without_longer(url_rules.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean")))
    found = {tuple(r.tokens) for r in rules.collect()}
    assert {(f"folder:f{i}",) for i in range(30)} | {("host:a",), ("host:net",)} == {t for t in found if len(t) == 1}
    assert {t for t in found if len(t) > 1} == {("folder:g0", "folder:x")}


def test_fixed_url_rules(spark):
    # URLs made up for the test: host, path and the rule that holds.
    urls = {
        "https://News.Example.NET/en/a?b": ("news.example.net", "/en/a", "example.net/en/"),
        "http://example.net/de/#/en/": ("example.net", "/de/", "net/"),
        "http://myexample.net": ("myexample.net", "", None),
        "ftp://w.org/fr/x": ("w.org", "/fr/x", "org/fr/"),
        "//example.com/de/": ("", "", None),
        None: ("", "", None),
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string").select(
        "url", url_rules.host_of(F.col("url")).alias("host"), url_rules.path_of(F.col("url")).alias("path")
    )
    found = table.withColumn("fixed", url_rules.fitting_rule(F.col("host"), F.col("path"), jobs.PAGE_RULES)).collect()
    assert {r.url: (r.host, r.path, r.fixed and r.fixed.rule) for r in found} == urls


def test_a_language_of_copies_keeps_its_sample(spark):
    rows = [("der Hund liegt auf dem Boden und schaut", "de")] * 5000 + [(f"the cat number {i} sat on a mat", "en") for i in range(30)]
    table = spark.createDataFrame(rows, "text string, lang string")
    samples = language.learn_samples(table)
    assert set(samples) == {"de", "en"} and all(samples.values())


def test_reserved_rights_beside_a_licence_are_no_notice(spark):
    mit = "Copyright 2020 Someone. All rights reserved.\n" + licences.TEMPLATES["MIT"][2]
    texts = {mit: {"MIT"}, "Copyright 2020.\nAll rights reserved.": {"Proprietary"}}
    found = licences.find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: {n.licence for n in r.notices} for r in found} == texts


def test_a_long_licence_is_found_however_it_is_altered(spark):
    """Even where every pair that would be looked for first is gone."""
    text = licences.full_texts()["GPL-3.0"][0]
    pairs = licences.pairs_in_order(text)
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    for pair in licences.telling_pairs(pairs, licences.THRESHOLD)[:: max(1, len(pairs) // 400)]:
        words[pairs.index(pair)] = "changed"
    found = licences.find_licences(spark.createDataFrame([("some words before " + " ".join(words) + " and after",)], "text string")).first()
    assert "GPL-3.0" in {n.licence for n in found.notices}


def test_ordinary_text_is_not_personal_data(spark):
    # Sentences made up for the test: code names, versions, coordinates and ranges.
    texts = [
        "the class AbstractSingletonProxyFactoryBean2 is", "version 10.2.33.4444 of it", "seats 100-200-3000 free",
        "at 48.8584 2.2945 12345 on the map", "pages 100-200 and 300-400", "getUserAccountById2 called", "call (212) 555-0147 today",
    ]
    corpus = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text")
    model = personal_data.learn_proposals(personal_data.propose_spans(corpus))
    found = personal_data.select_spans(personal_data.propose_spans(spark.createDataFrame([(t,) for t in texts], "text string")), model)
    assert {r.text for r in found.collect() if r.spans} == {texts[-1]}

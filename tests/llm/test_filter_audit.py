"""The audit of filters against running every order over every document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tariffscope.llm import jobs
from tariffscope.llm.filter_audit import audit_orders, failure_classes, repeats, store_failures
from tariffscope.sources.scratch import Scratch
from tests.conftest import data_dir


def run_orders(docs, filters: str) -> dict[tuple, tuple]:
    """Figures of each part, order and step, from ``(part, failed filters, labels)`` of each document."""
    found, removed = {}, Counter()
    for order in map("".join, permutations(filters)):
        for part in {d[0] for d in docs}:
            left = [d for d in docs if d[0] == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                failing = [d for d in everything if name in d[1]]
                lost = [sum(label in d[2] for d in gone) for label in ("good", "toxic")]
                found[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(d[1] == name for d in failing), *lost)
                removed[part, name] += len(gone)
    return {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def figures(audit) -> dict[tuple, tuple]:
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in audit.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_documents_equal_running_every_order(spark, folder):
    base = data_dir(folder)
    rows = spark.read.parquet(f"{base}/documents.parquet").orderBy("doc_id").collect()
    labels = {
        r.doc_id: {name for name, label in (("good", r.quality), ("toxic", r.toxic)) if label == 1}
        for r in spark.read.parquet(f"{base}/labels.parquet").collect()
    }
    docs, seen = [], set()
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), text in seen,
        ]
        seen.add(text)
        docs.append((r.lang or "", "".join(n for n, f in zip("ABCDE", failed) if f), labels.get(r.doc_id, set())))
    assert figures(jobs.document_filter_audit(spark, base)) == run_orders(docs, "ABCDE")


def test_small_tables(spark):
    """Nulls pass a filter, ids without a failure stay, and parts without documents give no rows."""
    rows = [(1, None, "x", None), (2, 5, "x", True), (3, 1, "y", None), (4, 9, "x", False), (5, None, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, size int, digest string, good boolean").withColumn("filter", F.lit("clash"))
    scratch = Scratch(spark, "audit-test")
    failures = store_failures(docs, scratch, {"A": F.col("size") > 4}) | {"B": repeats(docs, "digest")}
    marks = {"good": F.col("good"), "toxic": F.lit(False)}
    classes = failure_classes(docs.withColumn("part", F.lit("p")), failures, "part", marks, scratch)
    expected = [("p", f, {"good"} if i == 2 else set()) for i, f in ((1, ""), (2, "AB"), (3, ""), (4, "AB"), (5, "B"))]
    assert figures(audit_orders(classes, "AB", list(marks))) == run_orders(expected, "AB")
    none = failure_classes(docs.limit(0).withColumn("part", F.lit("p")), failures, "part", marks, Scratch(spark, "audit-test"))
    assert audit_orders(none, "AB", list(marks)).collect() == []

"""Proofs against a plain tree of digests, with nulls, repeated rows and group sizes around the powers of 16."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tariffscope.llm import jobs, manifest
from tests.conftest import data_dir


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and for each leaf the digests beside its path."""
    level, at, beside = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        for k, i in enumerate(at):
            start = i - i % 16
            beside[k] += "".join(level[start:i] + level[i + 1 : start + 16])
            at[k] = i // 16
        level = [sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0], beside


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 1, "a": 2, "b": 16, "c": 17, "d": 256, "e": 257, "f": 4100, "ä": 3}
    rows = [(s, i, sha(f"{s}{i}"), "mine") for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, id bigint, digest string, root string").repartition(5)
    found = {(r.row.source, r.row.id): r for r in manifest.merkle_proofs(table, "source", ["id"], "digest").withColumn(
        "beside", manifest.sibling_digest(F.col("steps"))).withColumn("folded", manifest.root_from(F.col("row.digest"), F.col("steps"))).collect()}
    assert len(found) == len(rows)
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([sha(f"{s}{i}") for i in range(sizes[s])]) for s in groups}
    root, above = plain_tree([trees[s][0] for s in groups])
    for s, up in zip(groups, above):
        for i, beside in enumerate(trees[s][1]):
            r = found[s, i]
            assert (r.group_digest, r.root, r.folded, r.beside) == (trees[s][0], root, root, sha(beside + up))
            assert r.row.root == "mine"


def test_root_ignores_storage_and_sees_changes(spark):
    rows = [("a", None, "same")] * 40 + [("a", 1, "x"), (None, 2, "y"), (None, 2, "z")]
    table = spark.createDataFrame([(s, i, sha(t)) for s, i, t in rows], "source string, id bigint, digest string")
    root = lambda df: {r.root for r in manifest.merkle_proofs(df, "source", ["id"], "digest").collect()}
    first = root(table)
    assert len(first) == 1 and root(table.repartition(7, F.rand(1))) == first
    assert root(table.withColumn("digest", F.sha2("digest", 256))) != first
    assert manifest.merkle_proofs(table.limit(0), "source", ["id"], "digest").collect() == []


def test_digest_tells_null_from_text(spark):
    values = [(None, "a"), ("-", "a"), ("", "-a"), ("1:a", None), ("a", "1:a"), ("a1:a", "")]
    digests = spark.createDataFrame(values, "x string, y string").select(manifest.digest_of(F.col("x"), F.col("y"))).distinct()
    assert digests.count() == len(values)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_altered_documents_fail(spark, folder):
    """Every fifth document is tested with small letters for capitals; only those with a capital fail."""
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    altered = docs.where((F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & F.col("text").rlike("[A-Z]"))
    proofs = jobs.document_proofs(spark, data_dir(folder))
    failed = {r.doc_id for r in proofs.where("not verified").collect()}
    assert failed == {r.doc_id for r in altered.select("doc_id").collect()} and proofs.count() == docs.count()

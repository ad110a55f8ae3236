"""Quality rules for whole texts: fixed measures, and likeness to trusted documents.

Every word and pair of neighbouring words is hashed into one of ``BUCKETS``
buckets.  Two multinomials over the buckets are estimated, one from trusted
documents and one from the whole corpus; a text's score is the mean log ratio of
the two over its own words and pairs, so long and short texts compare.  A text is
kept when its score reaches a threshold learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tariffscope.llm.workers import leaves_no_memory

BUCKETS = 2**16
MIX = np.uint64(0x9E3779B97F4A7C15)
WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Every fourth trusted document is kept out of the counts and sets the threshold instead;
# this share of those may fall under it.
TRUSTED_LOSS = 0.002
# Occurrences added to both sides of each ratio, so that rare buckets say little.
PRIOR = 5.0
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def word_hashes(text: str) -> np.ndarray:
    """64-bit hash of each word; words end at ASCII white space only."""
    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def gram_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of the words and of the pairs of neighbours."""
    pairs = words[:-1] * MIX + words[1:]
    return (np.concatenate([words, pairs]) * MIX >> np.uint64(48)).astype(np.int64)


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    keys = np.zeros(windows, np.uint64)
    for k in range(WINDOW):
        keys = keys * MIX + words[k : k + windows]
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    found = np.concatenate([[0], np.cumsum(counts[which] > 1)])
    at = np.arange(len(words))
    return int(np.count_nonzero(found[np.minimum(at + 1, windows)] > found[np.maximum(at - WINDOW + 1, 0)]))


def measures(text: str, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """The fixed measures of a text, in the order of ``MEASURES``."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@dataclass(frozen=True)
class Likeness:
    """Log ratio of each bucket, and the score from which a text is kept."""

    ratios: np.ndarray
    threshold: float = float("-inf")


def bucket_counts(docs: DataFrame, trusted: Column, text: str = "text") -> DataFrame:
    """How often each bucket occurs in all texts (``corpus``) and in the trusted ones (``target``)."""

    @leaves_no_memory
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for t, good in zip(batch["text"], batch["trusted"]):
                at, n = np.unique(gram_buckets(word_hashes(t)), return_counts=True)
                totals[0, at] += n
                if good:
                    totals[1, at] += n
        used = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": used, "corpus": totals[0, used], "target": totals[1, used]})

    flagged = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), trusted.alias("trusted"))
    parts = flagged.mapInPandas(count, "bucket bigint, corpus bigint, target bigint")
    return parts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))


def learn_likeness(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Likeness:
    """Fit the ratios and the threshold.

    ``labels`` holds ``key`` and a boolean ``trusted``.  All trusted documents are used, and the
    corpus side counts every text.  Without a trusted text every text is kept.
    """
    trusted = (
        labels.where("trusted").select(F.col(key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
        .withColumn("__tests", F.pmod(F.xxhash64(F.lit("tests"), "__key"), F.lit(4)) == 0)
    )
    # The keys grow with the corpus, so they are dealt over the tasks; the texts need no sorting.
    flagged = docs.select(key, text).join(trusted.hint("shuffle_hash"), F.col(key) == F.col("__key"), "left")
    counts = np.zeros((2, BUCKETS))
    for row in bucket_counts(flagged, F.coalesce(~F.col("__tests"), F.lit(False)), text).collect():
        counts[:, row["bucket"]] = row["corpus"], row["target"]
    corpus, target = counts
    expected = corpus * (target.sum() / max(corpus.sum(), 1.0))
    fitted = Likeness(np.log((target + PRIOR) / (expected + PRIOR)))
    # Scores are joined instead of texts.
    scores = add_quality(docs.select(key, text), fitted, text).where(F.col("n_words") >= WINDOW).select(key, "likeness")
    tests = scores.join(trusted.where("__tests"), F.col(key) == F.col("__key")).select("likeness")
    threshold = low_percentile(tests, "likeness", TRUSTED_LOSS)
    return Likeness(fitted.ratios, float("-inf") if threshold is None else threshold)


def low_percentile(rows: DataFrame, column: str, share: float) -> float | None:
    """Exact percentile of ``column`` for a small ``share``, from the least values alone; None without rows."""
    rows = rows.select(column).persist()
    place = share * max(rows.count() - 1, 0)
    least = [r[0] for r in rows.orderBy(column).offset(int(place)).limit(2).collect()]
    rows.unpersist()
    return least[0] + (place - int(place)) * (least[-1] - least[0]) if least else None


def add_quality(docs: DataFrame, model: Likeness, text: str = "text") -> DataFrame:
    """Add the fixed measures, ``likeness`` and ``alike`` (the threshold is reached).

    A null text counts as empty; a text without words has likeness 0.  Columns
    of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)

    @F.pandas_udf(f"{MEASURES}, likeness double")
    @leaves_no_memory
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in MEASURES.split(", ")] + ["likeness"]
        for batch in batches:
            rows = []
            for t in batch:
                words = word_hashes(t or "")
                likeness = float(shared.value[gram_buckets(words)].mean()) if len(words) else 0.0
                rows.append((*measures(t or "", words), likeness))
            yield pd.DataFrame(rows, columns=names)

    judged = docs.withColumn("__quality", judge(F.col(text)))
    names = [c.split()[0] for c in MEASURES.split(", ")] + ["likeness"]
    return (
        judged.withColumns({n: F.col(f"__quality.{n}") for n in names} | {"alike": F.col("__quality.likeness") >= model.threshold})
        .drop("__quality")
    )

"""Toxicity scores from the letters inside words.

A word is the bag of its character n-grams, ends included, and every n-gram has a
vector.  A passage of a few words is the mean of its words' vectors, which a linear
softmax turns into the probability that the passage is toxic; a text scores as high
as its most toxic passage, so one insult in a long document is not averaged away.
Vectors and softmax are trained together.  A misspelt or inflected word that was never
seen shares most of its n-grams with the known one, and so most of its vector.

Both layers are linear, so a trained model is reduced to one number for each n-gram
bucket, and scoring is sums over a text's characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.workers import leaves_no_memory

GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 17
BUCKETS = 2**BUCKET_BITS
DIMENSIONS = 16
PASSAGE = 5
# Characters that end a word besides white space; others may stand for letters in it.
ENDS = str.maketrans(dict.fromkeys(".,;:?!\"()[]{}<>/\\|", " "))
# Labelled texts that teach the model: about so many characters of each label, from
# distinct texts of at most LONGEST characters.
SAMPLE_CHARACTERS = 3_000_000
LONGEST = 20_000
# Each step takes a batch of the sample, of about so many characters.  The first steps look at the mean of
# whole texts, which finds the telling n-grams, the others at each text's most toxic passage.
BATCH_CHARACTERS = 500_000
FIRST_STEPS, STEPS, RATE = 80, 120, 0.1
# Texts are scored together up to so many characters.
TOGETHER = 2**20


@dataclass(frozen=True)
class Words:
    """The n-grams of some texts: one row of ``buckets`` for each length, a column for each character.

    ``starts`` has each word's first column, ``sizes`` its number of n-grams, and ``texts`` the
    index of each text's first word, with the number of words at the end.
    """

    buckets: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray


def read_words(texts: list[str]) -> Words:
    """Cut texts into words and hash their n-grams; the last bucket stands for none."""
    split = [t.lower().translate(ENDS).split() for t in texts]
    filled = [" ".join(words) for words in split if words]
    joined = " ".join(["", *filled, ""]) if filled else ""
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = codes == 32
    starts = np.flatnonzero(space)[:-1]
    letters = np.diff(np.flatnonzero(space)) - 1
    buckets = np.full((len(GRAMS), len(codes)), BUCKETS, np.int32)
    keys, inside = codes.copy(), np.ones(len(codes), bool)
    for n in range(2, max(GRAMS) + 1):
        width = len(codes) - n + 1
        if width <= 0:
            break
        # An n-gram may begin or end with a space, but not run across one.
        if n > 2:
            inside[:width] &= ~space[n - 2 : n - 2 + width]
        keys = keys[:width] * np.uint32(16777619) + codes[n - 1 :]
        if n in GRAMS:
            hashed = (keys * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)
            buckets[GRAMS.index(n), :width] = np.where(inside[:width], hashed, BUCKETS)
    sizes = sum(np.maximum(letters + 3 - n, 0) for n in GRAMS)
    return Words(buckets, starts, sizes, np.cumsum([0, *map(len, split)]))


def word_means(words: Words, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each word's n-grams; ``weights`` has a number for each bucket."""
    padded = np.append(weights, np.float32(0)).astype(np.float32)
    columns = padded[words.buckets[0]]
    for row in words.buckets[1:]:
        columns += padded[row]
    return np.add.reduceat(columns, words.starts) / words.sizes


def passage_means(words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every passage its text, its first word and its mean weight.

    A text of fewer than ``PASSAGE`` words is one passage.
    """
    if not len(words.starts):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    sums = np.concatenate([[0.0], np.cumsum(word_means(words, weights), dtype=np.float64)])
    counts = np.diff(words.texts)
    passages = np.where(counts > 0, np.maximum(counts - PASSAGE + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), passages)
    first = words.texts[text] + np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
    end = np.minimum(first + PASSAGE, words.texts[text + 1])
    return text, first, (sums[end] - sums[first]) / (end - first)


def worst_passages(words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts that have words, and the first word and mean weight of each one's highest passage."""
    text, first, mean = passage_means(words, weights)
    begins = np.flatnonzero(np.diff(text, prepend=-1))
    if not len(begins):
        return text, first, mean
    highest = np.maximum.reduceat(mean, begins)
    equal = np.flatnonzero(mean == np.repeat(highest, np.diff(np.append(begins, len(text)))))
    best = equal[np.flatnonzero(np.diff(text[equal], prepend=-1))]
    return text[best], first[best], mean[best]


def whole_texts(words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for the texts taken as a single passage each."""
    text = np.flatnonzero(np.diff(words.texts))
    first = words.texts[text]
    if not len(text):
        return text, first, np.zeros(0)
    return text, first, np.add.reduceat(word_means(words, weights), first) / (words.texts[text + 1] - first)


@dataclass(frozen=True)
class ToxicityModel:
    """A number for each n-gram bucket, the softmax's bias, and the score of a text without words."""

    weights: np.ndarray
    bias: float
    share: float

    def scores(self, texts: list[str]) -> np.ndarray:
        words = read_words(texts)
        text, _, mean = passage_means(words, self.weights)
        scores = np.full(len(texts), self.share)
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        if len(begins):
            odds = np.maximum.reduceat(mean, begins) + self.bias
            scores[text[begins]] = 1.0 / (1.0 + np.exp(-np.clip(odds, -30, 30)))
        return scores


def _columns(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def train(texts: list[str], labels: np.ndarray, share: float, seed: int = 0) -> ToxicityModel:
    """Fit vectors and softmax to whole texts with labels 0 and 1; both labels weigh the same.

    ``share`` is the score of texts without words: how common label 1 is.  If the texts don't have both
    labels, every text scores 0 or 1, like those given (0 without any).
    """
    labels = np.asarray(labels, int)
    present = np.bincount(labels, minlength=2)
    if not present.all():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 30.0 if present[1] else -30.0, share)
    rng = np.random.default_rng(seed)
    count = -(-sum(map(len, texts)) // BATCH_CHARACTERS)
    dealt = np.argsort(rng.random(len(texts)), kind="stable") % max(count, 1)
    batches = [(read_words([texts[i] for i in np.flatnonzero(dealt == k)]), labels[dealt == k]) for k in range(count)]
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (2, DIMENSIONS)).astype(np.float32), np.zeros(2, np.float32)
    seen = [np.full_like(values, 1e-8) for values in (vectors, softmax, bias)]
    for step in range(FIRST_STEPS + STEPS):
        words, label = batches[step % count]
        look = whole_texts if step < FIRST_STEPS else worst_passages
        text, first, mean = look(words, vectors @ (softmax[1] - softmax[0]))
        last = words.texts[text + 1] if step < FIRST_STEPS else np.minimum(first + PASSAGE, words.texts[text + 1])
        toxic = 1.0 / (1.0 + np.exp(-np.clip(mean + bias[1] - bias[0], -30, 30)))
        error = (toxic - label[text]) / (2.0 * present[label[text]])
        # Each word, and each n-gram in it, bears an equal part of its passage's error.
        used = _columns(first, last)
        part = np.repeat(error / (last - first), last - first) / words.sizes[used]
        width = np.diff(np.append(words.starts, words.buckets.shape[1]))[used]
        at, per_column = _columns(words.starts[used], words.starts[used] + width), np.repeat(part, width)
        blame = sum(np.bincount(row[at], per_column, BUCKETS + 1)[:BUCKETS] for row in words.buckets)
        touched = np.flatnonzero(blame)
        sides = np.outer(blame[touched], [-1, 1]).astype(np.float32)
        slopes = [
            (touched, sides @ softmax), (slice(None), sides.T @ vectors[touched]),
            (slice(None), np.array([-error.sum(), error.sum()], np.float32)),
        ]
        for values, total, (where, slope) in zip((vectors, softmax, bias), seen, slopes):
            total[where] += slope**2
            values[where] -= RATE * slope / np.sqrt(total[where])
    return ToxicityModel((vectors @ (softmax[1] - softmax[0])).astype(np.float32), float(bias[1] - bias[0]), share)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Train on a sample of ``docs``, labelled 0 or 1 in ``labels`` by ``key`` (other labels are passed over).

    The sample has about ``SAMPLE_CHARACTERS`` characters of each label, taken by the hash of the text.
    Copies count once, so a text that fills much of the table can't crowd out the others.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    usable = docs.where(F.length(text).between(1, LONGEST)).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"), F.length(text).alias("size")
    )
    distinct = usable.drop("text").join(marks, "key").select("label", "hash", "size").distinct()
    sizes = distinct.groupBy("label").agg(F.sum("size").alias("size"), F.count("*").alias("texts")).collect()
    place = F.col("hash") / F.lit(2.0**64) + 0.5
    shares = {row.label: min(1.0, SAMPLE_CHARACTERS / row.size) for row in sizes}
    chosen = F.lit(False)
    for of, share in shares.items():
        chosen = chosen | ((F.col("label") == of) & (place <= share))
    # Texts that no label chooses are left out before the join, so that few are shuffled.
    sample = (
        usable.where(place <= max(shares.values(), default=0.0)).join(marks, "key").where(chosen)
        .dropDuplicates(["label", "hash"]).orderBy("hash", "label").select("text", "label").toPandas()
    )
    toxic = sum(row.texts for row in sizes if row.label) / max(1, sum(row.texts for row in sizes))
    return train(list(sample["text"]), sample["label"].to_numpy(int), toxic)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Score of each whole text, from 0 to 1.  Null and texts without words score the share of toxic texts in the labels."""

    @F.pandas_udf("double")
    @leaves_no_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("")
            groups = texts.str.len().cumsum() // TOGETHER
            yield pd.concat([pd.Series(model.scores(list(part))) for _, part in texts.groupby(groups, sort=False)] or [pd.Series([], dtype=float)])

    return score(F.col(text))

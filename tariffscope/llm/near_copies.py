"""Joining texts whose word n-grams have a high Jaccard similarity, by signature trees.

A text's set holds the hashes of its distinct n-grams.  The join finds every
pair of different sets that is similar enough, and returns the groups they form:

1. Texts with equal sets are taken together first.
2. Two similar sets share at least one of the few rarest n-grams of each.  Sets of like size that share one
   meet in a signature tree; sets that share none are never compared.
3. A tree's nodes hold the combined bitmap of their sets' n-grams and the range of
   their sizes.  Trees are walked in pairs of nodes; a pair whose common bits and sizes rule out a
   similar pair below it is left.  Only the bitmaps travel to these trees.
4. Sets that the bitmaps leave as possibly similar form families.  The n-grams themselves travel once, to the
   tree of their family, where overlaps are counted exactly.

A tree returns one link per text at most, however many of its texts are similar.

How rare an n-gram is comes from a table of ``SLOTS`` counts, filled from all texts.  The table
decides only how many texts meet, never which pairs are found.  Where many meet, they are dealt into blocks, and
each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tariffscope.llm.workers import leaves_no_memory
from tariffscope.operators.components import connected_components
from tariffscope.sources.scratch import Scratch

MIX = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 2**20
# N-grams counted at a time; one found twice among them counts as repeated.
CHUNK = 4_000_000
# Texts whose sets a Python worker hands back at a time.
ROWS = 512
# Sets of a tree that one task holds, and sets of a leaf.
BLOCK = 2_000
LEAF = 128


@dataclass(frozen=True)
class Similarity:
    """N-grams of ``words`` words; sets are similar from ``percent`` of their union in common."""

    words: int = 5
    percent: int = 80

    def needed(self, size: int) -> int:
        """Common n-grams without which a set of this size has no similar one."""
        return -(-self.percent * size // 100)

    def holds(self, common: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``sizes``: both sizes added up."""
        return 100 * common >= self.percent * (sizes - common)


def ngrams(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams, A-Z in lower case; a shorter text is one n-gram."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(hashes))
    grams = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        grams = (grams ^ hashes[k : k + len(grams)]) * MIX
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def repeated_ngrams(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """For each slot, the logarithm of how often its n-grams repeat across texts (one byte each)."""

    @leaves_no_memory
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, waiting, held = np.zeros(SLOTS, np.int64), {}, 0

        def settle() -> None:
            grams = np.concatenate([*waiting.values()])
            waiting.clear()
            grams.sort()
            again = grams[1:][grams[1:] == grams[:-1]] % np.uint64(SLOTS)
            np.add.at(slots, again.astype(np.int64), 1)

        for batch in batches:
            for t in batch[text]:
                grams = ngrams(t, words)
                key = xxh3_128_digest(grams.tobytes())
                if len(grams) and key not in waiting:
                    waiting[key], held = grams, held + len(grams)
                if held >= CHUNK:
                    settle()
                    held = 0
        if waiting:
            settle()
        used = np.flatnonzero(slots)
        yield pd.DataFrame({"slot": used, "n": slots[used]})

    counts = docs.select(text).mapInPandas(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(SLOTS, np.uint8)
    levels[counts["slot"].to_numpy()] = np.log2(counts["n"].to_numpy() + 1).astype(np.uint8)
    return levels


def rarest(grams: np.ndarray, levels: np.ndarray, similarity: Similarity) -> np.ndarray:
    """The n-grams of which any similar set must share one: the first in an order common to all sets."""
    count = len(grams) - similarity.needed(len(grams)) + 1
    order = np.lexsort((grams, levels[(grams % np.uint64(SLOTS)).astype(np.int64)]))
    return grams[order[:count]]


def signature(grams: np.ndarray, band: int) -> bytes:
    """Bitmap of a set: each n-gram sets one bit, out of as many as the band's largest set has n-grams."""
    flags = np.zeros(max(8, 1 << band), np.uint8)
    flags[(grams % np.uint64(len(flags))).astype(np.int64)] = 1
    return np.packbits(flags).tobytes()


def size_bands(size: int, similarity: Similarity) -> list[int]:
    """Bands in which a set meets others.  Band ``b`` has the sets of up to 2**b n-grams and more than half as
    many, and the smaller ones that can be similar to one of these."""
    own = (size - 1).bit_length()
    return [own, own + 1] if size >= similarity.needed((1 << own) + 1) else [own]


def sketches(docs: DataFrame, key: str, text: str, levels: np.ndarray, similarity: Similarity) -> DataFrame:
    """``id``, size of the set, and if it isn't empty its digest, rarest n-grams, bands and bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    @leaves_no_memory
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part, rows = batch.iloc[start : start + ROWS], []
                for t in part["text"]:
                    grams = ngrams(t, similarity.words)
                    if len(grams):
                        bands = size_bands(len(grams), similarity)
                        rare = rarest(grams, shared.value, similarity).view(np.int64)
                        rows.append((len(grams), xxh3_128_digest(grams.tobytes()), rare, bands, signature(grams, bands[-1])))
                    else:
                        rows.append((0, None, None, None, None))
                made = pd.DataFrame(rows, columns=["size", "digest", "rare", "bands", "bits"])
                made.insert(0, "id", part["id"].to_numpy())
                yield made

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(sketch, "id bigint, size bigint, digest binary, rare array<bigint>, bands array<int>, bits binary")


class Node:
    """Part of a signature tree: the sets from ``start`` to ``end`` in the order of their sizes."""

    def __init__(self, sizes: np.ndarray, signatures: list[int], start: int, end: int):
        self.start, self.end = start, end
        self.least, self.most = int(sizes[start]), int(sizes[end - 1])
        self.children: list[Node] = []
        self.bits = self.hidden = 0
        if end - start > LEAF:
            middle = (start + end) // 2
            self.children = [Node(sizes, signatures, start, middle), Node(sizes, signatures, middle, end)]
            self.bits = self.children[0].bits | self.children[1].bits
            self.hidden = max(child.hidden for child in self.children)
        else:
            for row in range(start, end):
                self.bits |= signatures[row]
                # N-grams of a set that share a bit with another one of it.
                self.hidden = max(self.hidden, int(sizes[row]) - signatures[row].bit_count())

    def may_match(self, other: Node, similarity: Similarity) -> bool:
        """False if no set here can be similar to one there."""
        common = (self.bits & other.bits).bit_count() + min(self.hidden, other.hidden)
        common = min(common, self.most, other.most)
        return bool(similarity.holds(common, max(self.least, common) + max(other.least, common)))


def possible_overlaps(bits: list[bytes], sizes: np.ndarray, a: slice, b: slice) -> np.ndarray:
    """At most so many n-grams do the sets of two leaves have in common, by their bitmaps."""
    flags = [np.unpackbits(np.frombuffer(b"".join(bits[part]), np.uint8)).reshape(part.stop - part.start, -1).astype(np.float32) for part in (a, b)]
    hidden = [sizes[part] - table.sum(axis=1) for part, table in zip((a, b), flags)]
    common = flags[0] @ flags[1].T + np.minimum(hidden[0][:, None], hidden[1][None, :])
    return np.minimum(common, np.minimum(sizes[a][:, None], sizes[b][None, :])).astype(np.int64)


def exact_overlaps(sets: list[np.ndarray], sizes: np.ndarray, a: slice, b: slice) -> np.ndarray:
    """So many n-grams do the sets of two leaves have in common."""
    if a == b:
        columns, counts = np.unique(np.concatenate(sets[a]), return_counts=True)
        columns = columns[counts > 1]
    else:
        columns = np.intersect1d(np.concatenate(sets[a]), np.concatenate(sets[b]))
    if not len(columns):
        return np.zeros((a.stop - a.start, b.stop - b.start), np.int64)

    def table(part: slice) -> np.ndarray:
        every = np.concatenate(sets[part])
        rows = np.repeat(np.arange(part.stop - part.start), sizes[part])
        at = np.minimum(np.searchsorted(columns, every), len(columns) - 1)
        known = columns[at] == every
        cells = np.zeros((part.stop - part.start, len(columns)), np.float32)
        cells[rows[known], at[known]] = 1
        return cells

    return (table(a) @ table(b).T).astype(np.int64)


def tree_links(
    sizes: np.ndarray, blocks: np.ndarray, bits: list[bytes], sets: list[np.ndarray] | None, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all similar sets of a tree: each linked row and the first row it can reach.

    Without ``sets`` the bitmaps decide, and possibly similar sets are linked.
    ``blocks`` tells which of the two blocks of a task a set is from.
    """
    order = np.lexsort((sizes, blocks))
    sizes, bits = sizes[order], [bits[row] for row in order]
    ordered = None if sets is None else [sets[row] for row in order]
    signatures = [int.from_bytes(b) for b in bits]
    cut = int(np.count_nonzero(blocks == blocks.min()))
    first = Node(sizes, signatures, 0, cut)
    second = first if cut == len(sizes) else Node(sizes, signatures, cut, len(sizes))
    found, waiting = [], [(first, second)]
    while waiting:
        a, b = waiting.pop()
        if not a.may_match(b, similarity):
            continue
        if a.children or b.children:
            ours, theirs = a.children or [a], b.children or [b]
            waiting.extend((x, y) for x in ours for y in theirs if a is not b or x.start <= y.start)
            continue
        here, there = slice(a.start, a.end), slice(b.start, b.end)
        common = possible_overlaps(bits, sizes, here, there) if ordered is None else exact_overlaps(ordered, sizes, here, there)
        i, j = np.nonzero(similarity.holds(common, sizes[here][:, None] + sizes[there][None, :]))
        found.append((i + a.start, j + b.start))
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    root = np.arange(len(sizes))
    if (i != j).any():
        # Pass the least row along the links until nothing changes.
        while True:
            known = root.copy()
            np.minimum.at(root, i, root[j])
            np.minimum.at(root, j, root[i])
            root = root[root]
            if (root == known).all():
                break
    linked = np.flatnonzero(root != np.arange(len(sizes)))
    return order[linked], order[root[linked]]


TREE = ["tree", "low", "high"]


def search_trees(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Links ``a``, ``b`` among the sets of each tree and pair of blocks (the columns ``TREE``).

    ``members`` has ``id``, ``size``, ``block`` and ``bits`` (a bitmap as wide as the tree's band or
    wider), or the n-grams themselves as ``grams``.
    """
    exact = "grams" in members.columns

    def links(tree: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = tree["id"].to_numpy(), tree["size"].to_numpy()
        band = (int(sizes.max()) - 1).bit_length()
        if exact:
            sets = [np.frombuffer(g, np.uint64) for g in tree["grams"]]
            bits = [signature(s, band) for s in sets]
        else:
            sets, bits = None, [narrowed(b, max(8, 1 << band) // 8) for b in tree["bits"]]
        a, b = tree_links(sizes, tree["block"].to_numpy(), bits, sets, similarity)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    @leaves_no_memory
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        last = None
        for batch in batches:
            keys = batch[TREE].to_numpy()
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
            found = []
            for start, end in zip(starts, starts[1:]):
                if held and tuple(keys[start]) != last:
                    found.append(links(pd.concat(held) if len(held) > 1 else held[0]))
                    held = []
                last = tuple(keys[start])
                held.append(batch.iloc[start:end])
            if found:
                yield pd.concat(found)
        if held:
            yield links(pd.concat(held))

    return members.repartition(*TREE).sortWithinPartitions(*TREE).mapInPandas(search, "a bigint, b bigint").where("a <> b")


def narrowed(bits: bytes, length: int) -> bytes:
    """A bitmap folded to ``length`` bytes: each half on the other."""
    while len(bits) > length:
        half = len(bits) // 2
        bits = (int.from_bytes(bits[:half]) | int.from_bytes(bits[half:])).to_bytes(half)
    return bits


def dealt(members: DataFrame, trees: DataFrame) -> DataFrame:
    """Deal the ``member`` rows of each ``tree`` into blocks; ``trees`` tells how many ``sets`` each has.

    Up to ``BLOCK`` sets make one block.  Every pair of blocks, ``low`` and ``high``, is searched by itself.
    """
    blocks = F.ceil(F.col("sets") / BLOCK)
    return (
        members.join(trees.select("tree", "sets"), "tree")
        .withColumn("block", F.pmod(F.xxhash64("member"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("sets", "other")
    )


def ngram_sets(texts: DataFrame, words: int) -> DataFrame:
    """``digest``, ``size`` and ``grams`` (the hashes as bytes) of each text."""

    @leaves_no_memory
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                grams = [ngrams(t, words).tobytes() for t in batch["text"].iloc[start : start + ROWS]]
                yield pd.DataFrame({"digest": [xxh3_128_digest(g) for g in grams], "size": [len(g) // 8 for g in grams], "grams": grams})

    return texts.select("text").mapInPandas(convert, "digest binary, size bigint, grams binary")


def near_copies(
    docs: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``size`` of its set and ``component``.

    ``component`` is the least id that can be reached over similar sets, the row's own id
    included.  A text without words has an empty set and is similar to none.  Rows with the
    same id count as one text with several sets.  A row without an id has no component and links nothing.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    levels = repeated_ngrams(docs, text, similarity.words)
    rows = scratch.keep(sketches(docs, key, text, levels, similarity), "sketches")
    usable = rows.where(F.col("id").isNotNull() & F.col("digest").isNotNull())
    # One row for each different set; ``member`` is its short name in the postings.
    sets = usable.groupBy("digest").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "rare", "bands", "bits")]
    ).withColumn("member", F.xxhash64("digest"))
    postings = scratch.keep(
        sets.select("member", "bands", F.explode("rare").alias("gram"))
        .select("member", "gram", F.explode("bands").alias("band"))
        .select("member", F.xxhash64("gram", "band").alias("tree")),
        "postings",
    ).repartition("tree")
    # N-grams under which the same sets meet need one tree only.
    trees = (
        postings.groupBy("tree")
        .agg(F.count("*").alias("sets"), F.bit_xor("member").alias("who"), F.bit_xor(F.xxhash64("member")).alias("too"))
        .where(F.col("sets") > 1)
        .groupBy("sets", "who", "too").agg(F.min("tree").alias("tree"))
    )
    meeting = dealt(postings, trees).join(sets.select("member", "id", "size", "bits"), "member")
    possible = scratch.keep(search_trees(meeting, similarity), "possible")
    scratch.drop("postings")
    ties = connected_components(possible, scratch, "families")
    families = scratch.keep(
        ties.union(ties.select("b", "b").distinct()).select(F.col("a").alias("id"), F.col("b").alias("tree")),
        "families",
    )
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    exact = ngram_sets(texts.join(families.select("id"), "id", "left_semi"), similarity.words)
    members = dealt(
        usable.groupBy("digest").agg(F.min("id").alias("id")).join(families, "id").withColumn("member", F.col("id")),
        families.groupBy("tree").agg(F.count("*").alias("sets")),
    )
    links = scratch.keep(search_trees(members.join(exact, "digest"), similarity), "links")
    groups = connected_components(links, scratch, "groups")
    grouped = (
        usable.groupBy("digest").agg(F.min("id").alias("a"))
        .join(groups, "a", "left")
        .select("digest", F.coalesce("b", "a").alias("component"))
    )
    return rows.join(grouped, "digest", "left").select(
        F.col("id").alias(key), "size", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )

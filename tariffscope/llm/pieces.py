"""Encoding texts into the merge-type pieces of a SentencePiece vocabulary, and back.

A merge-type tokenizer joins neighbouring symbols in the order of the
vocabulary.  The same pieces are found here without running all merges over the
text: at each position take the longest piece that an Aho-Corasick automaton
matches, accept it if merging it together with the piece before it yields just
these two, else try its next shorter prefix, else step back.  Positions from
which no ending was found are marked in a bitfield and never tried again.

Spaces are written as ``▁`` and a text starts with one.  Pieces hold a ``▁`` only
as their first character, or consist of nothing else, so a text is encoded word
by word and the runs of ``▁`` between words are merged last.  Characters outside the
vocabulary become one piece per UTF-8 byte.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tariffscope.llm.workers import leaves_no_memory

SPACE = "▁"
# Words kept with their pieces in each Python worker.
CACHED_WORDS = 100_000
CACHED_PAIRS = 400_000
# Texts that a Python worker hands back at a time.
ROWS = 256
# A word, with the space that belongs to it, or a run of further spaces.
UNIT = re.compile(f"{SPACE}?[^{SPACE}]+|{SPACE}+(?={SPACE}[^{SPACE}])|{SPACE}+")


class CompatiblePairs(dict):
    """Whether two neighbouring pieces stay as they are when merged together, worked out once a pair."""

    def __init__(self, pieces: list[str], merged: Callable[[str], tuple[str, ...]]):
        super().__init__()
        self.pieces, self.merged = pieces, merged

    def __missing__(self, pair: int) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        left, right = self.pieces[pair >> 32], self.pieces[pair & 0xFFFFFFFF]
        kept = self[pair] = self.merged(left + right) == (left, right)
        return kept


class PieceTable:
    """The vocabulary of a merge-type model, and the pieces of single words."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.surfaces = [b""] * size
        self.is_byte = [False] * size
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value], self.surfaces[i], self.is_byte[i] = i, bytes([value]), True
            elif vocabulary.is_unknown(i):
                self.surfaces[i] = " ⁇ ".encode()
            elif not vocabulary.is_control(i):
                self.ids[piece], self.scores[piece] = i, vocabulary.get_score(i)
                self.surfaces[i] = piece.replace(SPACE, " ").encode()
        pieces = [""] * size
        self.lengths = [0] * size
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merged(piece) == (piece,):
                pieces[i], self.lengths[i] = piece, len(piece)
                self.automaton.add_word(piece, (len(piece) - 1, i))
        self.automaton.make_automaton()
        # The next shorter piece that starts each piece, or -1.
        self.shorter = [
            next((self.ids[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in self.automaton), -1) for p in pieces
        ]
        self.compatible = CompatiblePairs(pieces, self.merged)
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.encode_unit = lru_cache(CACHED_WORDS)(self._encode_unit)

    def merged(self, text: str) -> tuple[str, ...]:
        """Merge the characters of ``text``: best score first, then leftmost."""
        score, size = self.scores.get, len(text)
        symbols: list[str] = list(text)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = []
        for i in range(size - 1):
            joined = symbols[i] + symbols[i + 1]
            if (found := score(joined)) is not None:
                waiting.append((-found, i, joined))
        heapify(waiting)
        while waiting:
            _, left, joined = heappop(waiting)
            right = after[left]
            if not symbols[left] or right == size or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            right = after[left] = after[right]
            if right < size:
                before[right] = left
                wider = joined + symbols[right]
                if (found := score(wider)) is not None:
                    heappush(waiting, (-found, left, wider))
            if (left := before[left]) >= 0:
                wider = symbols[left] + joined
                if (found := score(wider)) is not None:
                    heappush(waiting, (-found, left, wider))
        return tuple(s for s in symbols if s)

    def backtrack(self, word: str) -> list[int]:
        """Ids of ``word``, found from the longest matches by stepping back.

        All its characters must be in the vocabulary.
        """
        shorter, lengths, compatible, size = self.shorter, self.lengths, self.compatible, len(word)
        longest = [-1] * size
        failed = 0  # bit k: no pieces from position k on end the word
        found: list[int] = []
        last = piece = -1
        position = 0
        while position < size:
            if piece < 0:
                piece = longest[position]
                if piece < 0:
                    # One pass of the automaton gives the longest matches end to end from here.
                    for end, (reach, match) in self.automaton.iter_long(word, position):
                        if longest[end - reach] == match:
                            break
                        longest[end - reach] = match
                    piece = longest[position]
            while piece >= 0:
                end = position + lengths[piece]
                if not (failed and failed >> end & 1) and (last < 0 or compatible[last << 32 | piece]):
                    break
                piece = shorter[piece]
            if piece >= 0:
                found.append(piece)
                last, position, piece = piece, end, -1
            else:
                failed |= 1 << position
                piece = found.pop()
                position -= lengths[piece]
                last = found[-1] if found else -1
        return found

    def _encode_unit(self, unit: str) -> tuple[int, ...]:
        if unit[-1] == SPACE:
            return tuple(self.ids[piece] for piece in self.merged(unit))
        if self.characters.issuperset(unit):
            return tuple(self.backtrack(unit))
        # Nothing merges across a character outside the vocabulary.
        ids: list[int] = []
        for known, part in groupby(unit, self.characters.__contains__):
            text = "".join(part)
            ids.extend(self.backtrack(text) if known else [self.byte_ids[b] for b in text.encode()])
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``; an empty text has none."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        units = UNIT.findall(marked)
        if 2 * SPACE not in marked:
            return list(chain.from_iterable(map(self.encode_unit, units)))
        ids: list[int] = []
        spaces = ""
        alone = self.ids[SPACE]
        for unit in units:
            if unit[-1] == SPACE:
                spaces += unit
                continue
            own = self.encode_unit(unit)
            # A space that its word does not take up merges with the spaces before it.
            if spaces and unit[0] == SPACE and own[0] == alone:
                spaces, own = spaces + SPACE, own[1:]
            if spaces:
                ids.extend(self.encode_unit(spaces))
                spaces = ""
            ids.extend(own)
        if spaces:
            ids.extend(self.encode_unit(spaces))
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``.  Each byte that is no part of a valid character becomes ``�``."""
        text = b"".join(map(self.surfaces.__getitem__, ids))
        try:
            decoded = text.decode()
        except UnicodeDecodeError:
            decoded = text.decode(errors="surrogateescape")
            decoded = re.sub("[\udc80-\udcff]", "�", decoded)
        first_is_space = len(ids) > 0 and not self.is_byte[ids[0]] and decoded.startswith(" ")
        return decoded[1:] if first_is_space else decoded


def read_model(spark: SparkSession, path: str) -> bytes:
    """Bytes of a model file in any store that Spark reads (about half a megabyte)."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()["content"])


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", out: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the piece ids of each text (array<int>), and the text that these ids decode to.

    Null and empty texts have no ids and decode to an empty text.
    """
    docs = docs.drop(out, decoded)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @leaves_no_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = [table.encode(t or "") for t in part.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                made = [pa.ListArray.from_arrays(ends, flat), pa.array(map(table.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, out, decoded])

    schema = StructType([*docs.schema, StructField(out, ArrayType(IntegerType())), StructField(decoded, StringType())])
    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text of each row's ids.  Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = PieceTable(shared.value)
        for batch in batches:
            yield pd.Series([table.decode(i.tolist()) if i is not None else "" for i in batch], dtype=object)

    return encoded.withColumn(out, decode(F.col(ids)))

"""Packing documents into training sequences along a space-filling curve.

A document's hashed trigram counts are projected to a few dimensions, and its
cell there gets a number on a Hilbert curve.  Range partitioning by that number
puts similar documents next to each other, and each partition is cut into
sequences as one stream of token ids, so neighbours share sequences and nothing
is padded inside a partition.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

FEATURES = 1024
DIMENSIONS = 3
DEPTH = 16
SEED = 7


def hashed_vector(text: bytes) -> np.ndarray:
    """Unit vector of a text's byte trigram counts, hashed to ``FEATURES`` places."""
    total = np.zeros(FEATURES)
    for at in range(0, max(len(text) - 2, 0), 1 << 20):
        b = np.frombuffer(text[at : at + (1 << 20) + 2], np.uint8).astype(np.uint16)
        total += np.bincount((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) & (FEATURES - 1), minlength=FEATURES)
    return total / (np.linalg.norm(total) or 1)


def hilbert_key(cells: np.ndarray, depth: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates in [0, 2**depth).

    Each level takes one bit of every coordinate as a Gray code; the reflections
    and swaps of the levels above are undone first, so that neighbouring positions
    are always neighbouring cells.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    bit = 1 << (depth - 1)
    while bit > 1:
        low = bit - 1
        for k in range(dims):
            mirrored = (x[k] & bit) != 0
            swap = np.where(mirrored, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[k] ^= swap
        bit >>= 1
    for k in range(1, dims):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(depth - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(depth - 1, -1, -1):
        for k in range(dims):
            key = key << 1 | (x[k] >> level & 1)
    return key


def curve_positions(texts: pd.Series) -> pd.Series:
    """Hilbert number of each text; null counts as empty."""
    directions = np.random.default_rng(SEED).normal(size=(FEATURES, DIMENSIONS))
    vectors = np.array([hashed_vector((t or "").encode("utf-8", "replace").lower()) @ directions for t in texts])
    cells = np.clip((vectors.reshape(-1, DIMENSIONS) / 8 + 0.5) * 2**DEPTH, 0, 2**DEPTH - 1)
    return pd.Series(hilbert_key(cells, DEPTH))


class WordIds(dict):
    """Token ids of white-space separated pieces, kept for pieces seen before.

    For a tokenizer that drops white space and ignores letter case.  The ids of
    a text are then those of its pieces in order, and a full stop or comma after
    an ASCII letter is a token by itself.  A piece of plain letters is one word to the
    tokenizer, so its bytes are merged at once.  Special tokens written out in a text
    count as such only in their own letter case, so pieces that may hold one go to
    the tokenizer as they are.  Holds at most ``limit`` pieces and
    starts afresh beyond that, which costs time but changes no result.
    """

    def __init__(self, path: str, limit: int = 600_000) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content.encode("utf-8").lower() for t in added]
        self.limit = limit

    def __missing__(self, piece: bytes) -> bytes:
        if piece[-1:] in (b".", b",") and piece[-2:-1].isalpha():
            ids = self[piece[:-1]] + self[piece[-1:]]
        elif piece.isalpha() and not any(t in piece.lower() for t in self.special):
            ids = np.array([t.id for t in self.merge(piece.decode("ascii"))], "<u4").tobytes()
        else:
            found = self.tokenizer.encode(piece.decode("utf-8"), add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        if len(self) >= self.limit:
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        whole = (text or "").encode("utf-8", "replace")
        lower = whole.lower()
        pieces = lower.split()
        if any(t in lower for t in self.special):
            pieces = [p if any(t in low for t in self.special) else low for p, low in zip(whole.split(), pieces, strict=True)]
        return b"".join(map(self.__getitem__, pieces))


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One encoder for all tasks of a Python process, so that the pieces it has seen serve the next."""
    return WordIds(tokenizer_file)


def power_parts(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]


class SequenceCutter:
    """Cuts a stream of documents into pieces that fill sequences of ``room`` tokens."""

    def __init__(self, room: int, first_id: int) -> None:
        self.room, self.sequence, self.filled = room, first_id, 0
        self.open: list[tuple] = []
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens, start = len(ids) // 4, 0
        while start < tokens:
            length = min(tokens - start, self.room - self.filled)
            self.open.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens))
            start += length
            self.filled += length
            if self.filled == self.room:
                self._close([self.room])

    def finish(self) -> None:
        """Deal the last, unfilled sequence out to sequences whose lengths are powers of two."""
        self._close(power_parts(self.filled))

    def _close(self, lengths: list[int]) -> None:
        pieces = iter(self.open)
        doc_id, start, left, ids, tokens = next(pieces, (None, 0, 0, b"", 0))
        for room in lengths:
            offset = 0
            while offset < room:
                if not left:
                    doc_id, start, left, ids, tokens = next(pieces)
                take = min(left, room - offset)
                self.done.append((doc_id, start, take, ids[: 4 * take], tokens, self.sequence, offset))
                start, left, ids, offset = start + take, left - take, ids[4 * take :], offset + take
            self.sequence += 1
        self.open, self.filled = [], 0


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of ``sequence_tokens``.

    Returns one row per piece: id, start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (place in the sequence).  Sequences are full, except the last of each
    partition, which is dealt out to sequences of power-of-two length; none
    needs padding.  ``tokenizer_file`` must be readable on every executor.

    Null and empty texts are just ``end_id``.  Rows that repeat an id are packed
    once each.  Copies of one text spread over partitions by the hash of their id.
    An empty table gives no rows.
    """
    schema = f"`{id_col}` long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        cutter = SequenceCutter(sequence_tokens, TaskContext.get().partitionId() << 40)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def flush() -> pa.RecordBatch:
            columns = list(zip(*cutter.done, strict=True)) or [[]] * len(types)
            cutter.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                cutter.add(doc_id, words.encode(text.as_py()) + end)
                if len(cutter.done) >= 4096:
                    yield flush()
        cutter.finish()
        yield flush()

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .withColumn("place", F.pandas_udf(curve_positions, "long")("text"))
        .withColumn("spread", F.xxhash64("id"))
        .repartitionByRange("place", "spread")
        .sortWithinPartitions("place", "spread", "id")
        .select("id", "text")
        .mapInArrow(pack, schema)
    )

"""Hard negatives for contrastive training, by one-bit codes with a guaranteed error.

A vector is turned at random and reduced to the signs of its coordinates.  Its
length and its alignment with that code are stored beside it.  Counting common bits
gives the part of an inner product along the code; by Cauchy-Schwarz the rest is
no larger than what both vectors have besides it.  So each pair gets an interval
that surely holds its inner product, and only pairs whose interval reaches what is
looked for are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deuce.llm.staging import staged
from deuce.session import scratch_path

SEED = 11
PLANES = 6
ANCHORS_AT_ONCE = 16_384
BLOCK_PAIRS = 1 << 20
FIRST_LOOK = 32
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class OneBitCodes:
    """Sign codes of vectors with ``dimensions`` coordinates, and the intervals they give."""

    def __init__(self, dimensions: int) -> None:
        rng = np.random.default_rng(SEED)
        self.turn = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        self.root = np.sqrt(dimensions)

    @staticmethod
    def pack(bits: np.ndarray) -> np.ndarray:
        """The last axis of ``bits`` as 64-bit words."""
        spare = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
        return np.packbits(np.pad(bits, spare), axis=-1).view(np.uint64)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(codes, norms, alignments): the alignment is the cosine between a vector and its code."""
        turned = vectors.astype(float) @ self.turn
        norms = np.linalg.norm(turned, axis=1)
        along = np.abs(turned).sum(1) / self.root
        return self.pack(turned > 0), norms, np.minimum(np.divide(along, norms, where=norms > 0, out=np.ones_like(norms)), 1)

    def intervals(self, asked: np.ndarray, codes: np.ndarray, norms: np.ndarray, alignments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds (asked, rows) of the inner products of the vectors ``asked`` with encoded rows.

        The asked vectors are cut to ``PLANES`` bits a coordinate, so that counting
        bits adds up their coordinates where a code has a one; what the cut leaves
        out widens the interval.
        """
        turned = asked.astype(float) @ self.turn
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-300)
        level = np.rint((turned - low) / step).astype(np.uint8)
        cut = np.abs(turned - low - step * level).sum(1, keepdims=True) / self.root
        ones = np.bitwise_count(codes).sum(-1, dtype=np.int64)
        total = np.zeros((len(asked), len(codes)), np.int64)
        for bit in range(PLANES):
            plane = self.pack(level >> bit & 1 == 1)
            for word in range(codes.shape[1]):
                total += np.bitwise_count(plane[:, None, word] & codes[None, :, word]).astype(np.int64) << bit
        along = (2 * (low * ones + step * total) - (low * len(self.turn) + step * level.sum(1, keepdims=True, dtype=np.int64))) / self.root
        squared = (turned**2).sum(1, keepdims=True)
        rest = np.sqrt(1 - alignments**2) * np.sqrt(np.maximum(squared - np.maximum(np.abs(along) - cut, 0) ** 2, 0))
        # The last term covers the rounding of the computation itself.
        spread = norms * (alignments * cut + rest + 1e-9 * np.sqrt(squared)) + 1
        middle = norms * alignments * along
        return middle - spread, middle + spread


@dataclass
class Asked:
    """Anchors and what is sought for them.

    A slot seeks, for the anchor of its number, the best scores from ``low`` to
    ``high``; the slots of an anchor follow one another.
    """

    ids: np.ndarray
    labels: list[str]
    vectors: np.ndarray
    same_label: bool
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Shortlist:
    """The ``k`` best rows of each slot so far, ties by smaller id; ``limit`` is what a new row must reach."""

    def __init__(self, limit: np.ndarray, k: int) -> None:
        self.limit, self.k = limit.copy(), k
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([slot, score, ids])], axis=1)
        rows = rows[:, np.lexsort((rows[2], ~rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.k - 1]
        self.limit[last[0]] = np.maximum(self.limit[last[0]], last[1])
        self.rows = rows[:, place < self.k]


def inner_products(a: np.ndarray, b: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Whole-number inner products row by row; ``norms`` bounds them.  Those beyond 64 bits raise an error."""
    if (norms < 2.0**62).all():
        return np.einsum("ij,ij->i", a, b)
    return np.array([sum(x * y for x, y in zip(p, q, strict=True)) for p, q in zip(a.tolist(), b.tolist(), strict=True)], np.int64)


def _search(rows: DataFrame, asked: Asked, limit: np.ndarray, k: int) -> DataFrame:
    """(slot, score, id): the best rows of each slot within each part of ``rows``."""
    dimensions = asked.vectors.shape[1]
    numbers = {label: n for n, label in enumerate(dict.fromkeys(asked.labels))}
    labels = np.array([numbers[x] for x in asked.labels])
    norms_asked = np.linalg.norm(asked.vectors.astype(float), axis=1)
    first = np.searchsorted(asked.anchor, np.arange(len(asked.ids) + 1))
    some = np.flatnonzero(np.diff(first))
    size = max(1, BLOCK_PAIRS // max(1, len(some)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, best = OneBitCodes(dimensions), Shortlist(limit, k)
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                ids, norms, alignments = (part.column(c).to_numpy() for c in ("id", "norm", "alignment"))
                vectors, codes = (part.column(c).flatten().to_numpy().reshape(len(part), -1) for c in ("vector", "code"))
                own = np.array([numbers.get(x, -1) for x in part.column("label").to_pylist()])
                low, high = code.intervals(asked.vectors[some], codes.view(np.uint64), norms, alignments)
                floor = np.minimum.reduceat(np.maximum(asked.low, best.limit), first[some])
                ceiling = np.maximum.reduceat(asked.high, first[some])
                reached = (high >= floor[:, None]) & (low <= ceiling[:, None])
                reached &= ((labels[some][:, None] == own) == asked.same_label) & (asked.ids[some][:, None] != ids)
                anchor, row = np.nonzero(reached)
                anchor = some[anchor]
                for start in range(0, len(row), BLOCK_PAIRS // 8):
                    a, r = anchor[start : start + BLOCK_PAIRS // 8], row[start : start + BLOCK_PAIRS // 8]
                    score = inner_products(asked.vectors[a], vectors[r], norms_asked[a] * norms[r])
                    times = first[a + 1] - first[a]
                    slot = np.repeat(first[a] - np.cumsum(times) + times, times) + np.arange(times.sum())
                    score, r = np.repeat(score, times), np.repeat(r, times)
                    fits = (score >= np.maximum(asked.low, best.limit)[slot]) & (score <= asked.high[slot])
                    best.add(slot[fits], score[fits], ids[r[fits]])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows], names=["slot", "score", "id"])

    return rows.select("id", "label", "vector", "code", "norm", "alignment").mapInArrow(search, "slot long, score long, id long")


def _best(rows: DataFrame, asked: Asked, k: int) -> DataFrame:
    """(slot, rank, score, id): the ``k`` best rows of each slot.

    A look at a small part of the rows comes first.  What it finds is there, so the
    full search need not return anything lower, however many tasks it has.
    """
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    limit = np.full(len(asked.anchor), LOWEST)
    look = _search(rows.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), asked, limit, k)
    for row in look.withColumn("rank", rank).where(F.col("rank") == k).collect():
        limit[row["slot"]] = row["score"]
    return _search(rows, asked, limit, k).withColumn("rank", rank).where(F.col("rank") <= k)


def encoded(vectors: DataFrame) -> DataFrame:
    """Add code, norm and alignment to rows (id, label, vector, is_anchor) with vectors of any length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, OneBitCodes] = {}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                code = known.setdefault(length, OneBitCodes(length))
                words, norms, alignments = code.encode(part.column("vector").flatten().to_numpy().reshape(-1, length))
                ends = pa.array(np.arange(0, words.size + 1, words.shape[1], dtype=np.int32))
                codes = pa.ListArray.from_arrays(ends, pa.array(words.view(np.int64).reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, codes, pa.array(norms), pa.array(alignments)], names=[*part.schema.names, "code", "norm", "alignment"]
                )

    schema = "id long, label string, vector array<long>, is_anchor boolean, code array<long>, norm double, alignment double"
    return vectors.mapInArrow(encode, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str,
    positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors are arrays of whole numbers, and scores their inner products.  An
    anchor's positives are the ``positives`` best other rows of its label.  For each
    of them the ``negatives`` best rows of other labels are returned whose score lies
    within ``window``, in per cent of the positive's.  Ties go to the smaller id, and
    fewer rows are returned where there are no more.

    Anchors are searched in rounds of about ``ANCHORS_AT_ONCE``, each against all
    rows.  Only vectors of equal length are compared.  Rows with a null id or label,
    or a vector that is null or empty, take no part.  A row with its anchor's id is
    never its partner; other rows that repeat an id count each by itself.  An empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<long>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = staged(encoded(rows.where("id is not null and label is not null and size(vector) > 0")), "codes")
    path = scratch_path(spark, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for length, count in rows.where("is_anchor").groupBy(F.size("vector")).count().orderBy("size(vector)").collect():
        partners = rows.where(F.size("vector") == length)
        rounds = -(-count // ANCHORS_AT_ONCE)
        for part in range(rounds):
            chosen = partners.where(F.col("is_anchor") & (F.pmod(F.xxhash64("id"), F.lit(rounds)) == part))
            frame = chosen.select("id", "label", "vector").toPandas()
            if frame.empty:
                continue
            ids, known = frame["id"].to_numpy(), frame["label"].tolist()
            stacked = np.stack(frame["vector"].to_numpy())
            all_slots = np.arange(len(ids))
            asked = Asked(ids, known, stacked, True, all_slots, np.full(len(ids), LOWEST), np.full(len(ids), HIGHEST))
            found = _best(partners, asked, positives).orderBy("slot", "rank").toPandas()
            if found.empty:
                continue
            score = found["score"].to_numpy()
            # The window in whole numbers: from the score's lower share, rounded up, to its upper, rounded down.
            low, high = -(-window[0] * score // 100), window[1] * score // 100
            asked = Asked(ids, known, stacked, False, found["slot"].to_numpy(), low, high)
            slots = pd.DataFrame({"slot": found.index, "anchor_id": ids[found["slot"]], "positive_id": found["id"], "positive_score": score})
            named = _best(partners, asked, negatives).join(F.broadcast(spark.createDataFrame(slots)), "slot")
            named.select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ).write.mode("append").parquet(path)
    return spark.read.parquet(path)

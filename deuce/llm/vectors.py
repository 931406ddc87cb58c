"""Near-duplicate vectors by lattice hashing.

Unit vectors are turned at random and cut into stretches of eight coordinates,
one per hash table.  A stretch's cell is the nearest point of the E8 lattice,
the densest in eight dimensions; each vector is also looked up in the
neighbouring cells it lies closest to.  Vectors that meet in a cell are compared
by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from deuce.llm.components import connected_components, local_roots
from deuce.llm.groups import dealt, lookup
from deuce.llm.staging import staged
from deuce.llm.topk import usable

SEED = 3
BLOCK_ROWS = 512


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest steps from one E8 point to another."""
    halves = [s for s in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    pairs = np.zeros((112, 8))
    for row, ((i, j), signs) in zip(pairs, product(combinations(range(8), 2), product((-1, 1), repeat=2)), strict=True):
        row[[i, j]] = signs
    return np.concatenate([np.array(halves), pairs])


def nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: the worst-rounded coordinate goes the other way if needed."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1) % 2)
    rest = x[odd] - point[odd]
    worst = np.abs(rest).argmax(1)
    point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: of the even integer points or those shifted by one half."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


class LatticeHash:
    """Cells of unit vectors in several tables, sized for pairs of at least ``cosine``."""

    def __init__(self, dimensions: int, cosine: float, tables: int, probes: int) -> None:
        rng = np.random.default_rng(SEED)
        self.dimensions, self.tables, self.probes = dimensions, tables, probes
        padded = -(-dimensions // 8) * 8
        turns = [np.linalg.qr(rng.normal(size=(padded, padded)))[0] for _ in range(-(-tables * 8 // padded))]
        self.turn = np.concatenate(turns, axis=1)[:dimensions, : 8 * tables]
        self.cell = 5.35 * np.sqrt(2 - 2 * min(cosine, 0.9999)) / np.sqrt(padded)
        self.steps = lattice_neighbours()
        self.mix = rng.integers(1, 1 << 62, 8) | 1

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """(vectors, tables, 1 + probes) cell numbers; the first is the vector's own cell."""
        x = (unit @ self.turn / self.cell).reshape(-1, 8)
        point = nearest_lattice_point(x)
        steps = np.argpartition(-(x - point) @ self.steps.T, self.probes, axis=1)[:, : self.probes]
        points = np.concatenate([point[:, None], point[:, None] + self.steps[steps]], axis=1)
        with np.errstate(over="ignore"):
            numbers = ((2 * points).astype(np.int64) * self.mix).sum(2)
        return numbers.reshape(len(unit), self.tables, 1 + self.probes)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def first_meeting(cells: np.ndarray, a: np.ndarray, b: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Of the pairs (a, b), which meet in no earlier table and in no lower cell of this one.

    A pair meets in the own cell of either member that the other looks up, so
    every pair is counted exactly once over all tables.
    """
    first = np.ones(len(a), bool)
    for t in range(table + 1):
        in_a = (cells[b, t] == cells[a, t, :1]).any(1)
        in_b = (cells[a, t] == cells[b, t, :1]).any(1)
        if t < table:
            first &= ~(in_a | in_b)
        else:
            top = np.iinfo(np.int64).max
            first &= np.minimum(np.where(in_a, cells[a, t, 0], top), np.where(in_b, cells[b, t, 0], top)) == cell
    return first


def near_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str, cosine: float = 0.93, tables: int = 8, probes: int = 2
) -> DataFrame:
    """Return (id, n_links, component_id, kept) for every row.

    Vectors of equal label and length are linked where their cosine reaches
    ``cosine``; n_links counts the other rows linked directly, component_id is
    the smallest id that links reach and kept marks its row.  Equal vectors are
    hashed once, whatever their number.  With the defaults a pair right at the
    limit is missed about once in 60,000; nearer pairs practically never.

    Null labels and ids, and vectors that are null, empty, zero or hold null or
    non-finite components link with nothing.
    """
    spark = vectors.sparkSession
    # Single-precision input loses nothing when it is shuffled as such.
    single = isinstance(vectors.select(vector_col).schema[0].dataType.elementType, FloatType)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        F.transform(vector_col, lambda x: x.cast("double")).alias("vector"),
    )
    good = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull() & F.col("label").isNotNull()
    rows = staged(rows.withColumn("vector", F.when(good, F.col("vector"))), "vectors")
    distinct = staged(
        rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    lengths = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    found = spark.createDataFrame([], "a long, b long, links long")
    for length in lengths:
        part = distinct.where(F.size("vector") == length)
        found = found.union(_links(part, LatticeHash(length, cosine, tables, probes), cosine, "array<float>" if single else "array<double>"))
    found = staged(found, "vector-links")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b"))
    classes = (
        distinct.join(links, distinct["id"] == links["a"], "left")
        .join(roots, distinct["id"] == roots["node"], "left")
        .select(
            "label",
            "vector",
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    return lookup(rows, classes, ["label", "vector"], "copies", "id").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _links(distinct: DataFrame, lattice: LatticeHash, cosine: float, shuffled_type: str) -> DataFrame:
    """(a, b, links): links of vector ``a`` found in one cell, counting copies, and the cell's smallest id that it reaches.

    ``shuffled_type`` must hold the vectors without rounding them.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, lattice.dimensions)
                cells = pa.array(lattice.cells(unit_rows(flat)).reshape(-1))
                width = lattice.tables * (1 + lattice.probes)
                offsets = pa.array(np.arange(0, width * len(part) + 1, width, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, cells)], names=[*part.schema.names, "cells"]
                )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, flat = batch.column("members"), batch.column("members").flatten()
            ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
            ids, copies, homes, blocks = (flat.field(n).to_numpy(zero_copy_only=False) for n in ("id", "copies", "home", "own_block"))
            vectors = flat.field("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, lattice.dimensions)
            tables, cells = batch.column("table").to_pylist(), batch.column("cell").to_pylist()
            split = np.not_equal(*(batch.column(n).to_numpy() for n in ("block_a", "block_b")))
            out: list[tuple] = []
            for k, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                unit, home, block = unit_rows(vectors[start:end]), homes[start:end], blocks[start:end]
                a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
                keep = home[a] | home[b]
                if split[k]:
                    keep &= block[a] != block[b]
                a, b = a[keep], b[keep]
                if not len(a):
                    continue
                near = np.union1d(a, b)
                a, b, unit, own, times = np.searchsorted(near, a), np.searchsorted(near, b), unit[near], ids[start:end][near], copies[start:end][near]
                order = np.argsort(own, kind="stable")
                rank = np.argsort(order, kind="stable")
                root = order[local_roots(len(near), rank[a], rank[b])][rank]
                new = first_meeting(lattice.cells(unit), a, b, tables[k], cells[k])
                a, b = a[new], b[new]
                links = np.bincount(a, times[b], len(near)) + np.bincount(b, times[a], len(near))
                out.append((own, own[root], links.astype(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["a", "b", "links"])

    schema = "label string, vector array<double>, id long, copies long, cells array<long>"
    probes = 1 + lattice.probes
    keys = ["label", "table", "cell"]
    hashes = staged(
        distinct.mapInArrow(hashed, schema).withColumns(
            {"vector": F.col("vector").cast(shuffled_type), "row": F.monotonically_increasing_id()}
        ),
        "cells",
    )
    # Cells are grouped without their vectors; only members of cells where some pair can meet fetch theirs.
    places = (
        hashes.select("row", "label", F.posexplode("cells").alias("place", "cell"))
        .withColumn("table", F.floor(F.col("place") / probes).cast("int"))
        .withColumn("home", F.col("place") % probes == 0)
        .drop("place")
    )
    shared = (
        places.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cell_rows"), F.max("home").alias("any_home"))
        .where("cell_rows > 1 and any_home")
        .select(*keys, "cell_rows", F.ceil(F.col("cell_rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    meeting = (
        lookup(places, staged(shared, "shared-cells"), keys, "cell_rows", "row")
        .where("blocks is not null")
        .groupBy("row")
        .agg(F.collect_list(F.struct("table", "cell", "home", "blocks")).alias("places"))
    )
    members = hashes.drop("cells").join(meeting, "row").select("label", "id", "copies", "vector", F.inline("places"))
    groups = [*keys, "block_a", "block_b"]
    return (
        dealt(members, "id")
        .repartition(*groups)
        .groupBy(*groups)
        .agg(F.collect_list(F.struct("id", "copies", "home", "own_block", "vector")).alias("members"), F.max("home").alias("any_home"))
        .where("size(members) > 1 and any_home")
        .select("table", "cell", "block_a", "block_b", "members")
        .mapInArrow(compared, "a long, b long, links long")
    )

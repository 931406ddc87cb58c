"""Near-duplicate documents by 64-bit SimHash, compared as vertical bit planes.

Each document's word shingles are hashed, and a fingerprint bit is set where
more than half of the hashes have it.  Fingerprints at most a few bits apart
share whole chunks of bits, which brings every such pair together in a bucket;
inside a bucket the fingerprints are stored as 64 bit planes, so one machine
word holds the same bit of 64 fingerprints and a carry-save counter adds up 64
distances at a time.  Words in which all distances exceed the radius are
abandoned at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.llm.components import connected_components, local_roots
from deuce.llm.groups import blocked, lookup
from deuce.llm.staging import staged

HASH_SEED = 42
BLOCK_ROWS = 1024
PART = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles; 0 without words.

    A-Z count as a-z and ASCII white space parts words.  A text with fewer words
    than a shingle needs is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    total = np.zeros(64, np.int64)
    for i in range(0, len(starts), PART):
        shingles = map(joined.__getitem__, map(slice, starts[i : i + PART], ends[i : i + PART]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(total * 2 > len(starts), bitorder="little").view("<i8")[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """(64, words) array: bit i of plane b is bit b of the i-th fingerprint."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    lanes = np.zeros((64, -(-len(prints) // 64) * 64 + 64), np.uint8)
    lanes[:, : len(prints)] = bits.T
    return np.packbits(lanes, axis=1, bitorder="little").view("<u8")


def close_lanes(planes: np.ndarray, step: int, live: np.ndarray, radius: int) -> np.ndarray:
    """Of the lanes set in ``live``, those within ``radius`` bits of the lane ``step`` places on."""
    jump, shift = divmod(step, 64)
    at = np.flatnonzero(live)
    out = np.zeros_like(live)
    digits = np.zeros((radius.bit_length(), len(at)), "<u8")
    beyond = ~live[at]
    for plane in range(64):
        row = planes[plane]
        other = row[np.minimum(at + jump, len(row) - 1)] >> np.uint64(shift)
        if shift:
            other |= row[np.minimum(at + jump + 1, len(row) - 1)] << np.uint64(64 - shift)
        carry = row[at] ^ other
        for digit in digits:
            digit ^= carry
            carry &= ~digit
        beyond |= carry
        if plane % 8 == 7:
            above, equal = np.zeros_like(beyond), ~np.zeros_like(beyond)
            for k in reversed(range(len(digits))):
                if radius >> k & 1:
                    equal &= digits[k]
                else:
                    above |= equal & digits[k]
                    equal &= ~digits[k]
            beyond |= above
            keep = beyond != ~np.uint64(0)
            at, digits, beyond = at[keep], digits[:, keep], beyond[keep]
            if not len(at):
                break
    out[at] = ~beyond
    return out


def close_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``radius`` bits inside groups of the given sizes, largest group first."""
    planes = bit_planes(prints)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(prints)) - 1
    reach = np.cumsum(sizes)
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, int(sizes.max(initial=0))):
        lanes = reach[np.searchsorted(-sizes, -step, side="left") - 1]
        live = np.zeros(planes.shape[1] * 64, np.uint8)
        live[:lanes] = left[:lanes] >= step
        found = close_lanes(planes, step, np.packbits(live, bitorder="little").view("<u8"), radius)
        if found.any():
            i = np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little"))
            first.append(i)
            second.append(i + step)
    return np.concatenate(first), np.concatenate(second)


def _link_buckets(radius: int):
    """Arrow function: buckets of (print, id) in, links (a, b) that span each bucket's groups out."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            sizes = members.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends, flat = np.cumsum(sizes), members.flatten()
            prints = flat.field("print").to_numpy(zero_copy_only=False).view(np.uint64)
            ids = flat.field("id").to_numpy(zero_copy_only=False)
            start = 0
            while start < len(sizes):
                before = ends[start] - sizes[start]
                stop = max(start + 1, int(np.searchsorted(ends, before + PART)))
                rank = start + np.argsort(-sizes[start:stop], kind="stable")
                lanes = np.concatenate([np.arange(ends[k] - sizes[k], ends[k]) for k in rank])
                a, b = close_pairs(prints[lanes], sizes[rank], radius)
                root = local_roots(len(lanes), a, b)
                moved = np.flatnonzero(root != np.arange(len(lanes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[lanes[moved]]), pa.array(ids[lanes[root[moved]]])], names=["a", "b"]
                )
                start = stop

    return link


def fingerprint_links(prints: DataFrame, radius: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect the ids of all distinct fingerprints up to ``radius`` bits apart.

    ``prints`` has one row (print, id) for each fingerprint.  The 64 bits are cut
    into ``radius`` + 2 chunks; two fingerprints within the radius agree on at
    least two of them, so each pair of chunks is one bucket key and no pair is
    missed.
    """
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    chunks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(chunks, 2)]
    keyed = prints.select(
        "print",
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)])
        ).alias("key"),
    ).select("key.table", "key.bits", "print", "id")
    keys = ["table", "bits", "block_a", "block_b"]
    return (
        blocked(keyed, ["table", "bits"], "print", block_rows)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("print", "id")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(_link_buckets(radius), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, max_distance: int = 3
) -> DataFrame:
    """Return (id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links reach, the document's
    own included.  Equal fingerprints are compared once, whatever their number.
    Null and empty texts have fingerprint 0 and link like any other.  Rows that
    repeat an id each get a row; a row with a null id keeps its fingerprint and
    takes the component of its equals, or null where none of them has an id.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = staged(docs.select(F.col(id_col).cast("long").alias("id"), prints_of(text_col).alias("print")), "prints")
    distinct = staged(prints.groupBy("print").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-prints")
    roots = connected_components(fingerprint_links(distinct.where("id is not null"), max_distance))
    groups = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        "print", "copies", F.coalesce("component", "id").alias("component_id")
    )
    return lookup(prints, groups, ["print"], "copies", "id").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )

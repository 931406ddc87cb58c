"""Fingerprints and groups against a plain comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from deuce.llm.components import connected_components
from deuce.llm.simhash import close_pairs, fingerprint_links, near_duplicates
from deuce.llm.queries import simhash_groups


def plain_fingerprint(text, width):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    counts = Counter(b for h in hashes for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in counts.items() if 2 * n > len(hashes))


def plain_groups(prints, radius):
    """Smallest id reachable from each id."""
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_get_the_groups_of_a_full_comparison(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()
    prints = {r.doc_id: plain_fingerprint(r.text, 3) for r in docs}
    groups = plain_groups(prints, 2)
    found = simhash_groups(spark, f"{data_dir}/{folder}").collect()
    assert len(found) == len(docs)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_exactly_the_close_pairs(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = base[rng.integers(0, 12, 700)] ^ (np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64)) * rng.integers(0, 2, 700).astype(np.uint64)
    prints ^= np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64)
    sizes = np.array([400, 170, 129, 1])
    a, b = close_pairs(prints, sizes, radius)
    group = np.repeat(range(4), sizes)
    expected = {(i, j) for i in range(700) for j in range(i + 1, 700) if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}
    assert len(a) == len(expected) and set(zip(a.tolist(), b.tolist(), strict=True)) == expected


def test_large_buckets_are_split_without_losing_links(spark):
    rng = np.random.default_rng(5)
    prints = [0] + [sum(1 << int(b) for b in rng.choice(20, 2, replace=False)) for _ in range(150)]
    rows = [(p, i) for i, p in enumerate(dict.fromkeys(prints))]
    links = fingerprint_links(spark.createDataFrame(rows, "print long, id long"), 2, block_rows=16)
    found = connected_components(links).collect()
    assert {r.node for r in found} == set(range(1, len(rows))) and {r.component for r in found} == {0}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 900), (None, 5)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 301)}
    assert connected_components(links.limit(0)).count() == 0


def test_odd_documents(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a b c d"), (4, "A b C d"), (4, "A b C d"), (5, "Ä b c d"), (6, "word " * 300_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = near_duplicates(docs, shingle_words=3, max_distance=2).collect()
    assert len(found) == len(rows)
    assert [r.component_id for r in found if r.doc_id in (1, 2, 3)] == [1, 1, 1]
    assert {r.component_id for r in found if r.doc_id in (None, 4)} == {4}
    assert near_duplicates(docs.limit(0)).count() == 0

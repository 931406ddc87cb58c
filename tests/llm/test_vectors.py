"""Vector groups and top-k search against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from deuce.llm.queries import top_inner_products, vector_groups
from deuce.llm.topk import exact_top_k
from deuce.llm.vectors import LatticeHash, lattice_neighbours, near_vectors, nearest_lattice_point


def plain_vector_groups(rows, cosine=0.93):
    """(id, links, component) of rows (id, vector, label)."""
    good = [
        (i, np.array(v, float), label)
        for i, v, label in rows
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    ]
    root = {i: i for i, *_ in rows}
    links = dict.fromkeys(root, 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, v, label) in enumerate(good):
        for j, w, other in good[k + 1 :]:
            if label == other and len(v) == len(w) and v @ w / math.sqrt((v @ v) * (w @ w)) >= cosine:
                links[i] += 1
                links[j] += 1
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {(i, links[i], find(i), find(i) == i) for i in root}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_get_the_groups_of_a_full_comparison(spark, data_dir, folder):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").collect()]
    found = vector_groups(spark, f"{data_dir}/{folder}").collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == plain_vector_groups(rows)


def test_dense_group_is_counted_once_over_blocks_and_tables(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    near = [(i, (centre + 0.18 * rng.normal(size=16)).tolist(), 1) for i in range(700)]
    odd = [(700 + i, v, 1) for i, v in enumerate([None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] * 16, [1.0, 2.0], centre.tolist(), centre.tolist()])]
    rows = near + odd + [(800, centre.tolist(), None), (801, centre.tolist(), None)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, copies int")
    found = {tuple(r) for r in near_vectors(vectors, "vec_id", "embedding", "label", tables=12, probes=6).collect()}
    expected = plain_vector_groups(rows)
    links, total = (dict((r[0], r[1]) for r in x) for x in (found, expected))
    assert all(links[i] <= total[i] for i in total)
    assert sum(links.values()) > 0.999 * sum(total.values())
    assert near_vectors(vectors.limit(0), "vec_id", "embedding", "label").count() == 0


@pytest.mark.parametrize(("kind", "margin"), [("double", 1e-10), ("float", 0)])
def test_pairs_next_to_the_limit_are_judged_in_double_precision(spark, kind, margin):
    rng = np.random.default_rng(4)
    rows = []
    for k in range(200):
        a, b = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
        cosine = 0.93 + (margin if k % 2 else -margin)
        pair = np.array([a, cosine * a + math.sqrt(1 - cosine**2) * b])
        rows += [(2 * k + n, v.tolist(), k) for n, v in enumerate(pair.astype(np.float32) if kind == "float" else pair)]
    vectors = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int")
    found = {tuple(r) for r in near_vectors(vectors, "vec_id", "embedding", "label", tables=12, probes=6).collect()}
    expected = set()
    for (i, v, _), (j, w, _) in zip(rows[::2], rows[1::2], strict=True):
        linked = int(np.dot(v, w) / math.sqrt(np.dot(v, v) * np.dot(w, w)) >= 0.93)
        expected |= {(i, linked, i, True), (j, linked, i if linked else j, not linked)}
    assert found == expected


def test_lattice_points_are_nearest():
    x = np.random.default_rng(2).normal(size=(200, 8)) * 3
    point, steps = nearest_lattice_point(x), lattice_neighbours()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(1), 2)
    own = ((x - point) ** 2).sum(1)
    assert (own[:, None] <= ((x[:, None] - point[:, None] - steps) ** 2).sum(2) + 1e-9).all() and own.max() <= 1 + 1e-9


def test_pairs_at_the_limit_meet_in_some_cell():
    rng = np.random.default_rng(3)
    a = rng.normal(size=(20_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    lattice = LatticeHash(64, 0.93, 8, 2)
    x, y = lattice.cells(a), lattice.cells(0.93 * a + math.sqrt(1 - 0.93**2) * b)
    meet = (x == y[:, :, :1]).any(2) | (y == x[:, :, :1]).any(2)
    assert meet.any(1).mean() > 0.9995


def plain_top(queries, rows, k):
    out = set()
    for q, v in queries:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q and len(v) == len(w))[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_inner_products_are_exact(spark, data_dir, folder):
    rows = [
        (r.vec_id, [math.floor(1024 * x) for x in r.embedding])
        for r in spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").collect()
        if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)
    ]
    found = top_inner_products(spark, f"{data_dir}/{folder}").collect()
    assert {tuple(r) for r in found} == plain_top([r for r in rows if r[0] % 100 == 0], rows, 10)


def test_ties_and_short_lists(spark):
    rows = [(i, [1, 1] if i % 7 else [3, -2]) for i in range(200)] + [(500, [5]), (501, None), (None, [9, 9]), (502, [10**8, 1])]
    data = spark.createDataFrame([(*r, 1) for r in rows], "id long, vector array<long>, score int")
    queries = data.where("id in (3, 7, 500, 501, 502)")
    found = exact_top_k(queries, data, "id", "vector", k=5).collect()
    known = [r for r in rows if r[0] is not None and r[1]]
    assert len(found) == 15
    assert {tuple(r) for r in found} == plain_top([r for r in known if r[0] in (3, 7, 500, 502)], known, 5)
    assert exact_top_k(queries.limit(0), data, "id", "vector").count() == 0
    assert exact_top_k(queries, data.limit(0), "id", "vector").count() == 0


def test_large_components_matter_only_where_they_meet(spark):
    big = 2**40
    rows = [(0, [big, 0, 1]), (1, [0, big, 2]), (2, [2**22, 5, 3]), (3, [-(2**22), 7, 4]), (4, [3, -big, 5]), (5, [1, 1, 1])]
    data = spark.createDataFrame(rows, "id long, vector array<long>")
    found = exact_top_k(data.where("id in (0, 5)"), data, "id", "vector", k=3).collect()
    expected = set()
    for query in (0, 5):
        scores = sorted((-sum(x * y for x, y in zip(rows[query][1], v, strict=True)), i) for i, v in rows if i != query)[:3]
        expected |= {(query, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected
    with pytest.raises(Exception, match="exceeds 64-bit"):
        exact_top_k(data.where("id = 0"), data.union(spark.createDataFrame([(9, [big, 0, 0])], data.schema)), "id", "vector").collect()

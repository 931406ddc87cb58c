"""Source quotas: the flow itself, and how near the chosen documents come to it."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from deuce.llm.mixing import capped_shares, mix_sources, route_tokens
from deuce.llm.queries import source_mix


def test_flow_prefers_fresh_text_and_meets_overlapping_quotas():
    flows = route_tokens({(0,): 10, (0, 1): 10, (1,): 2}, {0: 12, 1: 9}, 2)
    assert flows[(0,), 0] + flows[(0, 1), 0] == 12
    assert flows[(0, 1), 1] + flows[(1,), 1] == 9
    assert flows[(0,), 0] + flows[(0, 1), 0] + flows[(0, 1), 1] + flows[(1,), 1] == 21
    assert flows[(0,), 0] <= 10 and flows[(1,), 1] <= 2


def test_flow_costs_no_more_than_any_other_routing():
    caps, quota = {(0,): 2, (0, 1): 3}, {0: 3, 1: 3}
    flows = route_tokens(caps, quota, 2)

    def cost(a, b, c):
        first, second = max(0, a - 2), max(0, b + c - 3)
        return first + second

    possible = [x for x in product(range(5), range(7), range(7)) if x[0] + x[1] == 3 and x[2] == 3 and x[1] + x[2] <= 6]
    found = flows[(0,), 0], flows[(0, 1), 0], flows[(0, 1), 1]
    assert cost(*found) == min(cost(*x) for x in possible)


def test_many_overlapping_patterns_are_routed_fully():
    draw = Random(5)
    patterns = {tuple(sorted(draw.sample(range(40), draw.randint(1, 6)))) for _ in range(2000)}
    capacity = {p: draw.randint(1, 10_000) for p in patterns}
    quota = dict.fromkeys(range(40), sum(capacity.values()) // 30)
    flows = route_tokens(capacity, quota, 3)
    for source, tokens in quota.items():
        assert sum(n for (_, s), n in flows.items() if s == source) == tokens
    passes = {p: sum(flows[p, s] for s in p) / n for p, n in capacity.items()}
    assert max(passes.values()) <= 2 and min(passes.values()) >= 1


def test_shares_over_the_cap_are_shared_again():
    assert capped_shares({"a": 1, "b": 100}, {"a": 3, "b": 1}, 50, 2) == {"a": 2, "b": 48}
    assert capped_shares({}, {}, 0, 2) == {}


def test_mix_handles_odd_rows(spark):
    rows = [(1, ["a", None], 5), (2, None, 5), (3, ["x"], 5), (4, ["a", "a"], None), (None, ["a"], 7), (5, [None], 9), (5, [None], 9)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, mix_size long")
    mixed = mix_sources(docs, {"a": 12, None: 18}, F.col("sources"), F.col("mix_size")).collect()
    assert len(mixed) == len(rows)
    copies = {(r.doc_id, tuple(r.sources or ["-"])): r.mix_copies for r in mixed}
    assert copies[2, ("-",)] == copies[3, ("x",)] == 0
    assert max(copies.values()) <= 2
    assert 18 <= sum(r.mix_copies * r.mix_size for r in mixed) <= 30
    assert mix_sources(docs.limit(0), {"a": 1}, F.col("sources"), F.col("mix_size")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_source_comes_near_its_target(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = source_mix(spark, path).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{path}/documents.parquet").count()
    by_source: dict = {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        by_source.setdefault(r.source, []).append(r)
    total = sum(r.size for r in rows)
    assert sum(v[0].target for v in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert group[0].source_size == sum(r.size for r in group)
        assert sum(r.taken for r in group) == pytest.approx(group[0].target, rel=0.02, abs=30)
    assert sorted(map(str, rows)) == sorted(map(str, source_mix(spark, path).collect()))

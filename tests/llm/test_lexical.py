"""Lexical search returns what scoring every document for every query gives."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from deuce.llm import lexical
from deuce.llm.lexical import lexical_search, ranges, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def all_scores(queries, docs, k=10):
    """Each query's ranking, from the scores of all documents."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    lengths = [c.total() for _, c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    holding = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    found = {}
    for item, words in wanted.items():
        rows = []
        for (doc, own), length in zip(counts, lengths, strict=True):
            m = 10 + 90 * length * n // (total or 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m))
                for t in words if own[t]
            )
            if score > 0 and doc is not None:
                rows.append((-score, doc))
        found[item] = [(doc, -s) for s, doc in sorted(rows)[:k]]
    return found


def check(spark, queries, docs, k=10):
    asked = spark.createDataFrame(queries, "item_id long, text string")
    rows = lexical_search(asked, spark.createDataFrame(docs, "doc_id long, text string"), k).collect()
    found = {item: [] for item, _ in queries}
    for r in sorted(rows, key=lambda r: (r.item_id is None, r.item_id or 0, r.rank)):
        found[r.item_id].append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    assert found == all_scores(queries, docs, k)


def test_ranges():
    assert ranges(np.array([3, 9, 0]), np.array([5, 9, 2])).tolist() == [3, 4, 0, 1]


def test_terms_keep_other_alphabets_in_their_case():
    assert terms("It's ÄRGER, 3.5 中文!".encode()) == [b"it", b"s", "Ärger".encode(), b"3", b"5", "中文".encode()]


@pytest.mark.parametrize("chunk", [40, lexical.CHUNK_POSTINGS])
def test_made_up_documents(spark, monkeypatch, chunk):
    monkeypatch.setattr(lexical, "CHUNK_POSTINGS", chunk)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 3, 20, 400])))) for i in range(600)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(200)]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40])))) for i in range(30)]
    check(spark, queries, docs)


def test_odd_rows(spark):
    docs = [
        (1, None), (2, ""), (3, " .,! "), (None, "alpha beta"), (4, "alpha"), (4, "alpha"), (5, "Alpha alpha BETA"),
        (6, "x " * 70_000 + "beta"), (7, "Ärger ärger"), (8, "a\x00b"),
    ]
    queries = [(1, "alpha"), (1, "beta"), (2, None), (3, ""), (4, "Ärger"), (None, "b x"), (5, "missing")]
    check(spark, queries, docs, k=3)
    check(spark, queries, [])
    check(spark, [], docs)


def test_many_rounds_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 3)
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices("abcdefghij", k=rng.randint(1, 9)))) for i in range(100)]
    check(spark, [(i, rng.choice("abcdefghij")) for i in range(10)], docs)


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "alpha", 5, 6, 7)], "doc_id long, text string, id int, m int, score int")
    queries = spark.createDataFrame([(9, "alpha", 1, 2)], "item_id long, text string, doc int, rank int")
    assert [tuple(r)[:3] for r in lexical_search(queries, docs).collect()] == [(9, 1, 1)]

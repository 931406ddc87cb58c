"""Held-out accuracy of the toxicity model, and the sentences it blames."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from deuce.llm.queries import toxicity_scores, trained_toxicity
from deuce.llm.toxicity import SENTENCE, toxicity, train_toxicity


def test_held_out_documents_are_told_apart(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet").where("toxic is not null")
    rows = toxicity_scores(spark, path).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.score for r in rows if r.toxic]
    clean = [r.score for r in rows if not r.toxic]
    assert len(toxic) > 50
    assert sum(s >= 0.7 for s in toxic) / len(toxic) > 0.8
    assert sum(s >= 0.7 for s in clean) / len(clean) < 0.01
    # Clean texts strung together to 100,000 sentences are still clean.
    ids = spark.createDataFrame([(r.doc_id,) for r in rows if not r.toxic and r.score < 0.7], "doc_id long")
    texts = spark.read.parquet(f"{path}/documents.parquet").join(ids, "doc_id").select("text").collect()
    sentences = [m[0] for t in texts for m in SENTENCE.finditer(t.text or "")]
    score = trained_toxicity(spark, path).scorer()
    for count in (1000, 10_000, 100_000):
        assert score(".".join(random.Random(count).choices(sentences, k=count)))[0] < 0.7


def test_offending_sentence_is_located_from_document_labels_alone(spark):
    clean = ["the day was fine", "we walked home", "rain fell again", "bread is sold here"]
    rows = [(i, f"{clean[i % 4]}. {clean[(i + 1) % 4]}." + (" you rotter." if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    rows += [(900, None, 1), (901, "", 0), (None, "fine", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, toxic int, label string")
    model = train_toxicity(docs)
    judged = docs.select("doc_id", "text", "toxic", toxicity(F.col("text"), model).alias("found")).collect()
    assert len(judged) == len(rows)
    for r in judged:
        spans = [r.text[s.start : s.end] for s in r.found.sentences]
        assert spans == ([" you rotter"] if r.toxic and r.text else [])
        assert r.found.score == pytest.approx(float(bool(r.toxic and r.text)), abs=0.1)


def test_length_alone_makes_no_text_toxic(spark):
    clean = ["the day was fine", "we walked home", "rain fell again", "bread is sold here"]
    rows = [(i, f"{clean[i % 4]}. {clean[(i + 1) % 4]}." + (" you rotter." if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    score = train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int")).scorer()
    assert score("nothing known. " * 100_000)[0] < 0.7
    assert score(". ".join(clean) * 25_000)[0] < 0.7
    assert score("nothing known. " * 100_000 + "you rotter.")[0] > 0.7


def test_no_labels_means_no_suspicion(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, toxic int")
    judged = docs.select(toxicity(F.col("text"), train_toxicity(docs))["score"].alias("s")).first()
    assert judged.s < 1e-6

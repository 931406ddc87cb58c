"""Each stage of the corpus pipeline on made-up documents with odd rows among them."""

from __future__ import annotations

import random

import corpus_pipeline
from deuce.llm.staging import staged

#: Enough labelled texts that chance words can't pass for toxic ones.
DOCUMENTS = 1200
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, component_id long, size string"


def made_up_documents():
    """Clean texts of random words, a third with an offending sentence, then odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=40)) + "." + " you rotter." * (i % 3 == 0) for i in range(DOCUMENTS)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [(9200, texts[1], "a"), (9201, texts[2], "b"), (9202, None, None), (9203, "", "a"), (None, "a text without id", None)]
    # The credential is made up for this test.
    rows += [(9204, "some words before password=hunter2hunter2 and after it", "b")] * 2
    return [(i, t, None, s, None, "x", None, "y") for i, t, s in rows]


def test_stages_keep_clean_documents_and_their_decisions_hold(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, None, int(i % 3 == 0)) for i in range(DOCUMENTS)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, str(tmp_path)), name)
        results[name] = docs.collect()
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    clean = [i for i in range(DOCUMENTS) if i % 3]
    ids = {name: sorted(r.doc_id for r in rows if r.doc_id is not None) for name, rows in results.items()}
    assert ids["toxicity"] == [*clean, 9200, 9201, 9202, 9203, 9204, 9204]
    assert ids["near_duplicates"] == ids["secrets"] == [*clean, 9202, 9204, 9204]
    assert all(len([r for r in results[n] if r.doc_id is None]) == 1 for n in ("toxicity", "near_duplicates", "secrets"))
    assert {r.text for r in results["secrets"] if r.doc_id == 9204} == {"some words before [secret] and after it"}
    assert max(ids["source_mix"].count(i) for i in clean) == 2
    packed = {r.doc_id: 0 for r in results["source_mix"]}
    for piece in results["packing"]:
        packed[piece.doc_id] += piece.length / piece.doc_tokens
    assert {i: round(n) for i, n in packed.items() if i is not None} == {i: ids["source_mix"].count(i) for i in ids["source_mix"]}


def test_stages_take_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Packed pieces put together again give every document's tokens."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from deuce.llm.packing import hilbert_key, pack_sequences, power_parts, tokenizer_path, word_ids


def test_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[range(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = np.argsort(hilbert_key(cells, 3))
    assert sorted(hilbert_key(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def check_pieces(docs, pieces, room=2048):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = sorted(
        (r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (1,)) for r in docs if r.doc_id is not None
    )
    by_doc, by_sequence = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        by_doc.setdefault(p.doc_id, []).append((p.start, p.doc_tokens, tuple(ids.tolist())))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted((d, sum((p[2] for p in sorted(ps)), ())) for d, ps in by_doc.items()) == expected
    assert all(sum(len(p[2]) for p in ps) == ps[0][1] for ps in by_doc.values())
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == room or power_parts(end) == [end]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_token_lies_in_one_piece(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").dropDuplicates(["doc_id"])
    check_pieces(docs.collect(), pack_sequences(docs, tokenizer_path()).collect())


def test_odd_texts(spark):
    texts = [
        None, "", " \n", "It's 3,000.50 e.g. x., y.. Don't", "Ä  b c\x85d İI ΣΣ <|endoftext|>a",
        "中文。 \x00\x1c ﬁ \U0001f600.", "nospace" * 20_000, "café. café, é. ١.", "w " * 50_000,
        "One<|endoftext|>. Two <|startoftext|>, <|ENDOFTEXT|> <|EndOfText|>X. <|endoftext|>Y.",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = pack_sequences(docs, tokenizer_path()).collect()
    for i, text in enumerate(texts):
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == i)
        ids = np.frombuffer(b"".join(p[1] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert pack_sequences(docs.limit(0), tokenizer_path()).count() == 0


def test_plain_words_are_merged_without_the_whole_tokenizer(monkeypatch):
    words, text = word_ids(tokenizer_path()), "Unseenwords likezyxw, THESE qwrtplk."
    expected = np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    words.clear()
    for mark in (b".", b","):
        words[mark]
    monkeypatch.setattr(words, "tokenizer", None)
    assert words.encode(text) == expected
    assert word_ids(tokenizer_path()) is words

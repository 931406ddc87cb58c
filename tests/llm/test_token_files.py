"""Files of token ids give back every document as the tokenizer encodes it."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from deuce.llm.packing import tokenizer_path
from deuce.llm.token_files import map_file, read_token_files, write_token_files
from deuce.session import scratch_path

FILE = "byte_bpe_50k.json"


def round_trip(spark, docs):
    """Write (id, text) rows, check the files against the tokenizer, and return their folder."""
    folder = scratch_path(spark, "tokens")
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    write_token_files(table, folder, tokenizer_path(FILE), end_id=2)
    tokenizer = Tokenizer.from_file(tokenizer_path(FILE))
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([i for i, _ in docs], key=lambda i: (i is not None, i))
    start = 0
    for r in rows:
        assert r.start == start
        start += len(r.ids) // 4
    expected = sorted((i is not None, i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in docs)
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == expected
    return folder


def test_odd_texts(spark):
    blanks = "".join(map(chr, [0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x3000, 0x200B, 0x1C]))
    texts = [
        None, "", " ", "  ", "a ", " a", "a  b\n c\n\n d \t e", "it's I'LL 'd", "x" * 100_000, "w " * 50_000, "中文。 \U0001f600 é",
        "One<|endoftext|> two  <|endoftext|>", *[f"a{b} {b}b {b}{b} c{b}" for b in blanks],
    ]
    docs = [(i * 7 % 31, t) for i, t in enumerate(texts)]
    round_trip(spark, [*docs, (None, "no id"), (None, None), (3, "twice"), (3, "twice"), (-5, "negative")])


def test_empty_table(spark):
    round_trip(spark, [])


def test_files_can_be_mapped_without_spark(spark):
    """The format as the module describes it, read by hand."""
    folder = round_trip(spark, [(i, "some words " * i) for i in range(200)])
    parts = spark.read.parquet(f"{folder}/index").orderBy("part").collect()
    assert [p.start for p in parts] == np.cumsum([0, *[p.tokens for p in parts]])[:-1].tolist()
    for part in parts:
        ids = map_file(folder, part["name"] + ".ids", f"<u{part.id_bytes}")
        offsets = map_file(folder, part["name"] + ".offsets", "<u8")
        assert isinstance(ids, np.memmap) and part.id_bytes == 2
        assert (ids[offsets[1:] - 1] == 2).all() and (ids == 2).sum() == part.documents and offsets[-1] == len(ids)


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text").collect()
    round_trip(spark, [tuple(r) for r in docs])

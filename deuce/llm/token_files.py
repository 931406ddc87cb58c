"""Token ids of a corpus as flat binary files that training code can map into memory.

A corpus is a folder of parts.  Each part has three files without any header, all
little-endian: ``.ids`` holds the token ids one after another, ``.offsets`` the
64-bit place where each document begins in it, and the end of the last one, and
``.docs`` the documents' own 64-bit ids.  The Parquet table ``index`` lists the
parts in order with ``start``, the number of token ids in all parts before, so
a document's place in the whole corpus is its offset plus its part's start.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

NO_ID = np.iinfo(np.int64).min
FLUSH_BYTES = 8 << 20
# White space in the Unicode sense.
BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLANK_RUN = re.compile(f"[{BLANKS}][{BLANKS}]")
SPACE_AFTER_WORD = re.compile(f" (?<![{BLANKS}] )")


class StretchIds(dict):
    """Token ids of stretches of text with or without a space before them, kept for those seen before.

    Punctuation at the end of a word is split off by the tokenizer too, so it is
    looked up by itself.  A word of plain letters is never split, so its bytes are merged
    at once.  Holds at most ``limit`` stretches and starts afresh beyond that, which
    costs time but changes no result.
    """

    def __init__(self, tokenizer: Tokenizer, type_: np.dtype, spaced: bool, limit: int = 600_000) -> None:
        super().__init__()
        self.tokenizer, self.type, self.limit = tokenizer, type_, limit
        self.merge = tokenizer.model.tokenize
        # Byte-level alphabets write the space as a letter of its own.
        self.before, self.letter = (" ", chr(0x120)) if spaced else ("", "")
        self.tails = StretchIds(tokenizer, type_, False, limit) if spaced else self

    def __missing__(self, stretch: str) -> bytes:
        word = stretch.rstrip(string.punctuation)
        if word != stretch and word[-1:].isalpha():
            return self[word] + self.tails[stretch[len(word) :]]
        if word.isascii() and word.isalpha():
            found = [t.id for t in self.merge(self.letter + word)]
        else:
            found = self.tokenizer.encode(self.before + stretch, add_special_tokens=False).ids
        ids = np.array(found, self.type).tobytes()
        if len(self) >= self.limit:
            self.clear()
        if len(stretch) < 64:
            self[stretch] = ids
        return ids


class ByteLevelIds:
    """Token ids of texts for a byte-level BPE tokenizer, with the ids of words seen before kept.

    Such a tokenizer splits a text before it merges bytes, and no split runs
    from a word into the white space behind it, nor across a lone line break.  So a
    text can be cut there, and its ids are those of the stretches.  Texts with a
    special token written out go to the tokenizer whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.spaced = StretchIds(self.tokenizer, self.type, spaced=True)
        self.first = self.spaced.tails

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if any(t in text for t in self.special):
            return self.whole(text)
        if BLANK_RUN.search(text):
            first, *rest = SPACE_AFTER_WORD.split(text)
            return self.whole(first) + b"".join(map(self.spaced.__getitem__, rest))
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append((self.first[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest)))
        return self.first["\n"].join(lines)


@cache
def byte_level_ids(tokenizer_file: str) -> ByteLevelIds:
    """One encoder for all tasks of a Python process, so that what it has seen serves the next."""
    return ByteLevelIds(tokenizer_file)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write every document's token ids, followed by ``end_id``, to a new ``folder`` in order of document ids.

    ``folder`` is a path that all executors can reach and write, mounted or in a
    store that pyarrow knows.  Ids take two bytes each if the vocabulary allows it,
    else four.  A task that is tried again writes new files, and the index names
    only those of the attempt that counted.

    Null and empty texts are just ``end_id``.  Rows that repeat an id stand side by
    side, and rows without an id come first.  An empty table gives an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_ids(tokenizer_file)
        if end_id > np.iinfo(encoder.type).max:
            raise ValueError(f"the end id {end_id} does not fit the vocabulary's {encoder.type.itemsize} bytes")
        end = np.array([end_id], encoder.type).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path)
        place = documents = 0
        files = {}
        for batch in batches:
            if not len(batch):
                continue
            if not files:
                files = {kind: store.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "docs")}
                files["offsets"].write(np.zeros(1, "<u8").tobytes())
            lengths = np.zeros(len(batch), np.uint64)
            for k, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                files["ids"].write(ids)
                lengths[k] = len(ids) // encoder.type.itemsize
            ends = place + np.cumsum(lengths)
            files["offsets"].write(ends.astype("<u8").tobytes())
            files["docs"].write(batch.column("id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            place, documents = int(ends[-1]), documents + len(batch)
        for file in files.values():
            file.close()
        if documents:
            row = {"part": part, "name": name, "id_bytes": encoder.type.itemsize, "documents": documents, "tokens": place}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("part", pa.int32()), ("name", pa.string()), ("id_bytes", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]
            ))

    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .withColumn("spread", F.xxhash64("text"))
        .repartitionByRange("id", "spread")
        .sortWithinPartitions("id", "spread")
        .select("id", "text")
        .mapInArrow(write, "part int, name string, id_bytes int, documents long, tokens long")
        .write.parquet(f"{folder}/parts")
    )
    # One row a part, so the running total is a small table's.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = docs.sparkSession.read.parquet(f"{folder}/parts")
    parts.withColumn("start", F.coalesce(before, F.lit(0))).write.parquet(f"{folder}/index")


def map_file(folder: str, name: str, kind: str) -> np.ndarray:
    """A file of a corpus as an array: memory-mapped where it is mounted, else read from its store."""
    store, path = FileSystem.from_uri(f"{folder}/{name}")
    if isinstance(store, LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_stream(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, ids) for every document of a corpus, each part in a task of its own.

    ``start`` counts the token ids of all documents before, and ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = map_file(folder, f"{part['name']}.ids", f"<u{part['id_bytes']}")
            offsets = map_file(folder, f"{part['name']}.offsets", "<u8").astype(np.int64)
            docs = map_file(folder, f"{part['name']}.docs", "<i8")
            at = 0
            while at < len(docs):
                # At least one document, and no more of them than fit the flush size.
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + FLUSH_BYTES // 4, "right")) - 1)
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1 : to + 1], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[at:to], mask=docs[at:to] == NO_ID), pa.array(part["start"] + offsets[at:to]), pa.array(own, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )
                at = to

    index = spark.read.parquet(f"{folder}/index")
    return index.repartitionByRange(max(1, index.count()), "part").mapInArrow(read, "doc_id long, start long, ids binary")

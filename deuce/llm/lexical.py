"""Ranked lexical search over a length-stratified index.

A document's length enters its score only through one whole number, the
normaliser.  Documents with the same normaliser form a stratum, and within it a
term's postings are kept by term frequency, so what a posting adds to a score is
computed once per frequency.  The best postings of a query's terms bound what a
stratum can offer; strata are visited from the highest bound down, until
the bound falls below the scores already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deuce.llm.staging import staged
from deuce.session import scratch_path

# ASCII letters in lower case, digits and all other alphabets make terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
FLAT, BY_LENGTH = 10, 90
SCALE = 1_000_000_000
QUERIES_AT_ONCE = 4096
CHUNK_POSTINGS = 1 << 20
FIRST_LOOK = 32


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order, with repeats."""
    return text.translate(TERM_BYTES).split()


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term's occurrences count in a document with normaliser ``m``, before the term's weight."""
    return SCALE * tf // (1000 * tf + 8 * m)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, end), one range after another."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class StratifiedIndex:
    """Postings of some documents by term, stratum and term frequency.

    ``ids`` and ``m`` describe the documents; ``doc``, ``term`` and ``tf`` the postings.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, weights: np.ndarray) -> None:
        self.ids = ids
        strata, stratum = np.unique(m, return_inverse=True)
        self.strata = len(strata)
        order = np.lexsort((-tf, stratum[doc], term))
        doc, term, tf = doc[order], term[order], tf[order]
        # A group is a term's postings of one frequency within one stratum; its impact is computed once.
        keys = np.stack([term, stratum[doc], tf])
        first = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)]) if len(doc) else np.zeros(0, np.int64)
        impact = weights[term[first]] * gain(tf[first], strata[stratum[doc[first]]])
        self.doc, self.impact = doc, np.repeat(impact, np.diff(np.r_[first, len(doc)]))
        # A list is a term's postings within one stratum, the highest impact first.
        new = np.flatnonzero(np.r_[True, (keys[:2, 1:] != keys[:2, :-1]).any(0)]) if len(doc) else first
        self.starts, self.ends = new, np.r_[new[1:], len(doc)] if len(new) else new
        self.list_stratum, self.list_top = stratum[doc[new]], self.impact[new]
        self.term_lists = np.searchsorted(term[new], np.arange(len(weights) + 1))

    def search(self, query: np.ndarray, k: int, least: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents found before (``ids``, ``scores``) and these, ties by smaller id.

        Only scores of ``least`` or more count.
        """
        lists = ranges(self.term_lists[query], self.term_lists[query + 1])
        bound = np.zeros(self.strata, np.int64)
        np.add.at(bound, self.list_stratum[lists], self.list_top[lists])
        order = np.argsort(-bound, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        at, step = 0, 1
        while at < len(order) and bound[order[at]] >= (least if len(scores) < k else scores[-1]):
            visited = place[self.list_stratum[lists]]
            visited = lists[(visited >= at) & (visited < at + step)]
            postings = ranges(self.starts[visited], self.ends[visited])
            docs, which = np.unique(self.doc[postings], return_inverse=True)
            found = np.zeros(len(docs), np.int64)
            np.add.at(found, which, self.impact[postings])
            docs, found = docs[found >= least], found[found >= least]
            ids, scores = np.r_[ids, self.ids[docs]], np.r_[scores, found]
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            at, step = at + step, step * 2
        return ids, scores


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, tfs): each document's number of terms, and those among ``numbers`` with their frequencies."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, found, times = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py() or b"")
                own = Counter(filter(numbers.__contains__, words))
                lengths.append(len(words))
                found.extend(map(numbers.__getitem__, own))
                times.extend(own.values())
                ends.append(len(found))
            arrays = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(a, pa.int32())) for a in (found, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), *arrays], names=["id", "n", "terms", "tfs"]
            )

    return docs.mapInArrow(count, "id long, n long, terms array<int>, tfs array<int>")


def _best(postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, k: int, least: np.ndarray) -> DataFrame:
    """(query, id, score): the best documents of each part of ``postings`` (id, m, terms, tfs), from each query's ``least`` score up."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)

        def visit(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids, m = rows["id"].to_numpy(), rows["m"].to_numpy()
            lengths = rows["terms"].combine_chunks().value_lengths().to_numpy()
            term, tf = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tfs"))
            index = StratifiedIndex(ids, m, np.repeat(np.arange(len(ids)), lengths), term, tf, weights)
            for number, query in enumerate(queries):
                best[number] = index.search(query, k, least[number], *best[number])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= CHUNK_POSTINGS:
                visit(held)
                held, size = [], 0
        if held:
            visit(held)
        query = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c).astype(np.int64)) for c in ([query], *zip(*best, strict=True))], names=["query", "id", "score"]
        )

    return postings.mapInArrow(search, "query long, id long, score long")


def lexical_search(
    queries: DataFrame, docs: DataFrame, k: int = 10, query_id: str = "item_id", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (query id, rank, document id, score): each query's ``k`` best documents with a score above 0.

    A document scores the sum, over the query's distinct terms, of the term's
    weight times the gain of its frequency; both are whole numbers, so scores are
    exact.  Document counts, term counts and lengths cover all of ``docs``.
    Equal scores go by smaller id.

    Queries are searched in rounds of about ``QUERIES_AT_ONCE``; a round reads the
    texts once and keeps only its own terms' postings.

    Null texts have no terms and neither add to the counts nor turn up; documents
    without an id add to them but can't turn up.  Rows that repeat a document's id
    count and turn up each by itself; rows that repeat a query's id are one query
    with the terms of all.  Queries without terms, and empty tables, give no rows.
    """
    spark = docs.sparkSession
    asked = staged(queries.select(F.col(query_id).alias("id"), F.col(text_col).cast("binary").alias("text")), "queries")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rounds = -(-asked.count() // QUERIES_AT_ONCE)
    path = scratch_path(spark, "ranked")
    found = spark.createDataFrame([], asked.select("id").schema.add("doc", "long").add("score", "long"))
    found.write.parquet(path)
    for part in range(rounds):
        by_id: dict[object, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == part).collect():
            by_id.setdefault(row["id"], set()).update(terms(bytes(row["text"] or b"")))
        vocabulary = sorted(set().union(*by_id.values()))
        if not vocabulary:
            continue
        numbers = {t: k for k, t in enumerate(vocabulary)}
        postings = staged(_postings(texts, numbers), "postings")
        documents, length = postings.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([term_weight(documents, holding.get(t, 0)) for t in range(len(vocabulary))], np.int64)
        known = (
            postings.where("id is not null and size(terms) > 0")
            .select("id", F.expr(f"{FLAT} + ({BY_LENGTH} * n * {documents}L) div {length or 1}L").alias("m"), "terms", "tfs")
            .repartitionByRange("m", F.xxhash64("id"))
            .sortWithinPartitions("m")
        )
        ids = list(by_id)
        wanted = [np.array(sorted(numbers[t] for t in by_id[i]), np.int64) for i in ids]
        # What a small part of the documents offers is there, so the other tasks need not return anything lower.
        least = np.ones(len(ids), np.int64)
        look = _best(known.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), wanted, weights, k, least)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
        for row in look.withColumn("place", place).where(F.col("place") == k).collect():
            least[row["query"]] = row["score"]
        best = _best(known, wanted, weights, k, least)
        names = spark.createDataFrame(list(enumerate(ids)), asked.select(F.lit(0).cast("long").alias("query"), "id").schema)
        best = best.withColumnRenamed("id", "doc").join(F.broadcast(names), "query").select("id", "doc", "score")
        best.write.mode("append").parquet(path)
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "doc"))
    return (
        spark.read.parquet(path)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(F.col("id").alias(query_id), "rank", F.col("doc").alias(id_col), "score")
    )

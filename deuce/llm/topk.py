"""Exact top-k search by distributed histogram selection.

Every query is scored against every row.  Histograms of the scores, refined a
few bits at a time, close in on each query's k-th best score; only rows that
reach it are then returned, ties by smaller id.  Scores are never stored: each
pass computes them again in blocks and keeps counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deuce.llm.staging import staged

DIGIT_BITS = 8
WAVE = 16_384
CHUNK = 1 << 21


def scaled_components(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def _scores(queries: np.ndarray, rows: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Integer inner products, in floating point where that is exact; an error if one that counts exceeds 64 bits."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        return (queries.astype(float) @ rows.astype(float).T).astype(np.int64)
    scores = queries @ rows.T
    if bound >= 2**63:
        # Beyond 64 bits a product wraps around, which puts it far from its estimate.
        off = np.abs(queries.astype(float) @ rows.astype(float).T - scores) > 2**61
        for query, row in zip(*np.nonzero(off & valid), strict=True):
            exact = sum(int(x) * int(y) for x, y in zip(queries[query], rows[row], strict=True))
            if not -(2**63) <= exact < 2**63:
                raise OverflowError("an inner product exceeds 64-bit integers")
    return scores


def _blocks(frames: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """(row ids, scores, mask of the pairs that count) for blocks of bounded size."""
    size = max(1, CHUNK // max(1, len(ids)))
    for frame in frames:
        frame = frame[frame["vector"].map(len) == queries.shape[1]]
        for at in range(0, len(frame), size):
            part = frame.iloc[at : at + size]
            own = part["id"].to_numpy(np.int64)
            valid = ids[:, None] != own
            yield own, _scores(queries, np.stack(part["vector"].to_numpy()).astype(np.int64), valid), valid


def _kth_scores(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, bits: int) -> np.ndarray:
    """Each query's k-th best score, or the smallest possible one if it has fewer partners."""
    # Scores count from the smallest possible one, without a sign.
    lowest = np.uint64(1 << bits)
    low = np.zeros(len(ids), np.uint64)
    need = np.full(len(ids), k)
    shift = bits + 1
    while shift:
        width = 1 << min(DIGIT_BITS, shift)
        shift -= min(DIGIT_BITS, shift)
        start, left = low.copy(), need.copy()

        def count(frames: Iterator[pd.DataFrame], shift=shift, width=width, start=start, left=left) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(ids), width), np.int64)
            for _, scores, valid in _blocks(frames, ids, queries):
                digit = (scores.astype(np.uint64) + lowest - start[:, None]) >> np.uint64(shift)
                valid &= digit < width
                query, _ = np.nonzero(valid)
                total += np.bincount(query * width + digit[valid].astype(np.int64), minlength=total.size).reshape(total.shape)
            above = total[:, ::-1].cumsum(1)[:, ::-1] - total
            query, digit = np.nonzero((total > 0) & (above < left[:, None]))
            yield pd.DataFrame({"query": query, "digit": digit, "n": total[query, digit]})

        sums = (
            rows.mapInPandas(count, "query int, digit int, n long")
            .groupBy("query", "digit")
            .agg(F.sum("n").alias("n"))
            .withColumn("above", F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("digit"))) - F.col("n"))
        )
        limit = rows.sparkSession.createDataFrame(pd.DataFrame({"query": np.arange(len(ids), dtype=np.int32), "need": left}))
        last = sums.join(F.broadcast(limit), "query").where("above < need").groupBy("query").agg(
            F.min_by(F.struct("digit", "above", "n"), "digit").alias("d")
        )
        for query, (digit, above, _) in last.collect():
            low[query] = start[query] + np.uint64(digit << shift)
            need[query] = left[query] - above
    return (low - lowest).astype(np.int64)


def exact_top_k(queries: DataFrame, rows: DataFrame, id_col: str, vector_col: str, k: int = 10) -> DataFrame:
    """Return (query_id, rank, id, score): each query's ``k`` rows of largest inner product.

    Vectors are arrays of whole numbers.  A row is no partner of the query with
    its own id; ties go to the smaller id; a query with fewer partners gets them
    all.  Only vectors of equal length are compared.  Rows with a null id or
    vector take no part.  A product that needs more than 64 bits is an error.
    Queries are broadcast in waves of about ``WAVE``, so memory doesn't grow with
    their number.
    """
    spark = rows.sparkSession
    named = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector")]
    asked = staged(queries.select(*named).where("id is not null and size(vector) > 0"), "queries")
    data = staged(rows.select(*named).where("id is not null and size(vector) > 0"), "vectors")
    found = spark.createDataFrame([], "query_id long, id long, score long")
    ends = [F.max(F.array_max("vector")), F.min(F.array_min("vector"))]
    most = [max(abs(x or 0) for x in t.agg(*ends).first()) for t in (asked, data)]
    for length, count in asked.groupBy(F.size("vector")).count().orderBy("size(vector)").collect():
        bits = min(63, max(1, (most[0] * most[1] * length).bit_length()))
        waves = -(-count // WAVE)
        for wave in range(waves):
            part = asked.where((F.size("vector") == length) & (F.pmod(F.xxhash64("id"), F.lit(waves)) == wave)).toPandas()
            if part.empty:
                continue
            ids, vectors = part["id"].to_numpy(np.int64), np.stack(part["vector"].to_numpy()).astype(np.int64)
            kth = _kth_scores(data, ids, vectors, k, bits)

            def reach(frames: Iterator[pd.DataFrame], ids=ids, vectors=vectors, kth=kth) -> Iterator[pd.DataFrame]:
                best = pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
                for own, scores, valid in _blocks(frames, ids, vectors):
                    query, row = np.nonzero(valid & (scores >= kth[:, None]))
                    new = pd.DataFrame({"query_id": ids[query], "id": own[row], "score": scores[query, row]})
                    best = pd.concat([best, new]).sort_values(["query_id", "score", "id"], ascending=[True, False, True])
                    best = best.groupby("query_id").head(k)
                yield best

            found = found.union(staged(data.mapInPandas(reach, "query_id long, id long, score long"), "reached"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

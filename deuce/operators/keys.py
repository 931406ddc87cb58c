"""Consecutive surrogate ids in key order, without a global sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deuce.session import stage_table

_ROW_BITS = 33


def assign_consecutive_ids(df: DataFrame, order: Sequence[str], id_column: str, start_after: int = 0) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` without gaps in ``order``.

    The rows are range-partitioned and sorted on ``order``; each row's place
    inside its partition comes from ``monotonically_increasing_id`` and each
    partition's offset from a running total over the per-partition counts,
    a table with one row per partition.  No task sees more than its own
    range.  The numbered rows are stored first so the ids stay fixed
    when the result is read again.  ``order`` should be unique per row; ties
    are numbered in an arbitrary order.
    """
    cols = [F.col(c) for c in order]
    sorted_rows = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    numbered = stage_table(sorted_rows.withColumn("_pos", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_pos"), _ROW_BITS).alias("_part")
    counts = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    within = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    result = numbered.withColumn("_part", F.shiftright(F.col("_pos"), _ROW_BITS)).join(F.broadcast(offsets), "_part")
    new_id = (F.lit(start_after) + F.col("_offset") + within + F.lit(1)).cast("bigint")
    return result.select(new_id.alias(id_column), *df.columns)

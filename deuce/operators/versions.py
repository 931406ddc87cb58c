"""Runs of unchanged attributes in ordered history rows (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attribute_runs(df: DataFrame, key: Sequence[str], order: str, attributes: Sequence[str], version: str = "version") -> DataFrame:
    """Number maximal runs of consecutive rows with equal attributes.

    Within each key, rows in ``order``; a new version starts whenever any
    attribute differs from the previous row (NULL equals NULL).  Returns
    key, version (from 1), first_<order>, last_<order> and the attributes.
    The window is partitioned by key, so each key's history is one sorted run.
    """
    w = Window.partitionBy(*key).orderBy(order)
    changed = F.lit(False)
    for a in attributes:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = F.when(F.lag(order).over(w).isNull() | changed, 1).otherwise(0)
    flagged = df.select(*key, order, *attributes, starts.alias("_start"))
    numbered = flagged.withColumn(version, F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy(*key, version).agg(
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
        *[F.first(a, ignorenulls=False).alias(a) for a in attributes],
    )

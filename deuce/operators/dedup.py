"""Grouped modes and latest-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mode_per_group(df: DataFrame, by: Sequence[str], value: str, alias: str | None = None, count_alias: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per group; ties take the lowest value.

    A group with no non-null value gets NULL.  The mode is a partial
    aggregate, so a hot group is combined map-side before the shuffle.
    """
    aggs = [F.mode(value, deterministic=True).alias(alias or value)]
    if count_alias:
        aggs.append(F.count(value).alias(count_alias))
    return df.groupBy(*by).agg(*aggs)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each key, the ``columns`` of the row with the greatest ``order``.

    Rows are reduced with ``max_by`` over a struct of the order columns, a
    partial aggregate: a key that appears in many batches never gathers its
    rows in one place.  The order must be unique within a key.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*key).agg(picked.alias("_latest")).select(*key, *[F.col("_latest")[c].alias(c) for c in columns])

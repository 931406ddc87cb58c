"""Tables that one run writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deuce.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The lineage ends there: a lost executor costs a reread, not a recomputation,
    and later steps read only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

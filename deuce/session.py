"""Session settings the jobs rely on: the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and stage warehouse rewrites there, so it must be
    visible to every executor (a distributed file system on a cluster).  Only
    a session that runs within one machine may leave it unset; it gets a new
    temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and spark.sparkContext.master.partition("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Lineage is cut there, and later reads prune columns and push filters down.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_clustered(df: DataFrame, name: str, column: str) -> DataFrame:
    """Stage ``df`` as ``stage_table`` does, in buckets of ``column``.

    Spark knows that equal values of the column share a bucket, so groupings whose
    keys include it and joins on it alone read the table without a shuffle.  Each task
    writes a file for every bucket it has rows of.
    """
    spark, table = df.sparkSession, f"`{scratch_name(name.replace('-', '_'))}`"
    path = scratch_path(spark, name)
    df.write.bucketBy(_buckets(spark), column).option("path", path).format("parquet").saveAsTable(table)
    staged = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name; the files stay, as those of every staged table
    return staged


@contextmanager
def joins_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Let queries run inside join tables on several keys without a shuffle when both are stored in buckets of one of them.

    Spark shuffles such tables by all keys otherwise, as a guard against few large buckets.
    """
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_name(name: str) -> str:
    """A new catalog database name for one run."""
    return f"{name}_{uuid.uuid4().hex[:12]}"

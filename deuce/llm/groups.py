"""Looking up and comparing the members of groups when one group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.llm.staging import staged

HOT_GROUPS = 1000


def lookup(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, unit: str) -> DataFrame:
    """Left join of ``groups``, one row per key with its number of rows in ``size``, to ``rows``.

    Fewer than ``HOT_GROUPS`` groups can hold more than that fraction of all rows.
    Only those are broadcast; their rows, and rows with a null key, are spread by the hash of
    ``unit``, so no task of the join gets a whole hot group.
    """
    found = F.struct(*[c for c in groups.columns if c not in keys])
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) > total / HOT_GROUPS
    plain = F.col("hot").isNull() & F.forall(F.array(*[F.col(k).isNotNull() for k in keys]), lambda known: known)
    marked = rows.join(F.broadcast(groups.where(hot).select(*keys, found.alias("hot"))), keys, "left")
    rest = groups.where(~hot).select(*keys, found.alias("rest"), F.lit(0).cast("long").alias("spread"))
    spread = F.when(plain, 0).otherwise(1 + F.pmod(F.xxhash64(unit), F.lit(HOT_GROUPS))).cast("long")
    return (
        marked.withColumn("spread", spread)
        .join(rest, [*keys, "spread"], "left")
        .select(*rows.columns, F.coalesce("hot", "rest").alias("found"))
        .select(*rows.columns, "found.*")
    )


def dealt(rows: DataFrame, unit: str) -> DataFrame:
    """Deal each group's rows into its number of ``blocks``, so that each pair of members meets in some block.

    Adds ``block_a``, ``block_b`` and the row's ``own_block``, chosen by the hash of ``unit``.
    Each row joins the block pairs that contain its own block, so no task ever
    holds more than about two blocks.  A group of one block stays whole (0, 0).
    """
    return (
        rows.withColumn("own_block", F.pmod(F.xxhash64(unit), "blocks").cast("int"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("block_a", F.least("own_block", "other_block"))
        .withColumn("block_b", F.greatest("own_block", "other_block"))
        .drop("blocks", "other_block")
    )


def blocked(rows: DataFrame, keys: list[str], unit: str, block_rows: int) -> DataFrame:
    """Split groups of more than ``block_rows`` rows into blocks of about that size (see ``dealt``)."""
    large = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("group_rows"))
        .where(F.col("group_rows") > block_rows)
        .withColumn("blocks", F.ceil(F.col("group_rows") / block_rows).cast("int"))
    )
    found = lookup(rows, staged(large, "large-groups"), keys, "group_rows", unit).drop("group_rows")
    return dealt(found.withColumn("blocks", F.coalesce("blocks", F.lit(1))), unit)

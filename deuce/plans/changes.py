"""What each re-sent season file changed in the stored tables.

The tables are compared just before and just after each delivery.  A fact table can
only change in the delivery's own season, so only that partition is
compared; dimensions are compared whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.operators.constraints import TableSpec
from deuce.plans.load import TABLE_ORDER, apply_deliveries
from deuce.plans.model import TABLES
from deuce.session import scratch_path, stage_table
from deuce.warehouse.store import Warehouse

KEYS = {"season": "int", "tourney_id": "string", "match_num": "int", "player_id": "string"}


def table_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per record that differs between two versions of a table.

    Records match by the table's key.  Columns: table_name, the four key columns
    (null where they aren't in the table's key), change (added, removed or changed) and
    changed_columns, the differing columns of a changed record in table order.
    Null equals null, and the generated id is ignored.
    """
    old, new = (df.select(F.struct(*spec.batch_columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in spec.key]
    values = [c for c in spec.batch_columns if c not in spec.key]
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    keys = [(F.coalesce(f"new.{k}", f"old.{k}") if k in spec.key else F.lit(None)).cast(t).alias(k) for k, t in KEYS.items()]
    return (
        old.join(new, same_key, "full_outer")
        .select(F.lit(spec.name).alias("table_name"), *keys, change.alias("change"), F.array_join(differing, ",").alias("changed_columns"))
        .where("change is not null")
        .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))
    )


def _versions(warehouse: Warehouse, season: int) -> dict[str, DataFrame]:
    """The stored tables as they are now, facts of one season only."""
    tables = {n: warehouse.table(n) for n in TABLE_ORDER}
    return {n: stage_table(t.where(F.col("season") == season) if "season" in TABLES[n].key else t, f"{n}-version") for n, t in tables.items()}


def delivery_changes(warehouse: Warehouse, raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Apply delivered files one by one in order of arrival, and return what each changed.

    Takes what ``apply_deliveries`` takes, and leaves the warehouse as it does.  Columns:
    delivery_id, then those of ``table_changes``.  A rejected file changes nothing, and
    a header-only file removes its season's matches and rankings.
    """
    path = scratch_path(warehouse.spark, "changes")
    # One row per delivered file, in the order in which the files take effect.
    for delivery in deliveries.orderBy("delivered_at", "delivery_id").select("delivery_id", "season").collect():
        own = F.col("delivery_id") == delivery["delivery_id"]
        before = _versions(warehouse, delivery["season"])
        apply_deliveries(warehouse, raw.where(own), deliveries.where(own))
        after = _versions(warehouse, delivery["season"])
        for name in TABLE_ORDER:
            found = table_changes(before[name], after[name], TABLES[name])
            found.select(F.lit(delivery["delivery_id"]).cast("long").alias("delivery_id"), "*").write.mode("append").parquet(path)
    schema = "delivery_id long, table_name string, " + ", ".join(f"{k} {t}" for k, t in KEYS.items()) + ", change string, changed_columns string"
    warehouse.spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return warehouse.spark.read.schema(schema).parquet(path)

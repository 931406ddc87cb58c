"""Stored-table rules as data-quality checks.

A ``TableSpec`` declares a table's columns, required columns, length limits,
allowed values, key, id column and season partitioning.  Each check returns
its violations as rows counted per batch, so one job validates every batch
of a load at once and a load can reject exactly the batches that fail.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deuce.functions.parsing import fit_length

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}

VIOLATION_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A stored table: columns in order and the rules its rows must meet."""

    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    max_length: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    id_column: str | None = None
    partition_by: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def batch_columns(self) -> list[str]:
        """The columns a batch supplies: all but the generated id."""
        return [c.name for c in self.columns if c.name != self.id_column]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required and c.name != self.id_column]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" + (" NOT NULL" if c.required else "") for c in self.columns)

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _TYPES[c.type], not c.required) for c in self.columns])

    def conform(self, batch: DataFrame, keep: Sequence[str] = (), whole: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns, then the batch columns in table order, cast to
        their stored types, with excess trailing spaces cut unless in ``whole``."""
        out = [F.col(k) for k in keep]
        for c in self.batch_columns:
            col = F.col(c).cast(c_type(self, c))
            if c in self.max_length and c not in whole:
                col = fit_length(col, self.max_length[c])
            out.append(col.alias(c))
        return batch.select(*out)


def c_type(spec: TableSpec, name: str) -> str:
    return next(c.type for c in spec.columns if c.name == name)


def _rule_rows(agg_row_cols: list[tuple[str, str, F.Column]], spec: TableSpec, batch: DataFrame, by: Sequence[str]) -> DataFrame:
    if not agg_row_cols:
        return batch.sparkSession.createDataFrame([], ", ".join([f"{b} {dict(batch.dtypes)[b]}" for b in by]) + ", " + VIOLATION_SCHEMA)
    aggs = [expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(agg_row_cols)]
    counted = batch.groupBy(*by).agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_v{i}").cast("bigint").alias("violations"))
            for i, (rule, col, _) in enumerate(agg_row_cols)
        ]
    )
    return (
        counted.select(*by, F.inline(entries))
        .filter(F.col("violations") > 0)
        .select(*by, F.lit(spec.name).alias("table_name"), "rule", "column_name", "violations")
    )


def check_not_null(batch: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Rows missing a required value, per batch and column."""
    return _rule_rows([("not_null", c, F.count_if(F.col(c).isNull())) for c in spec.required], spec, batch, by)


def check_domain(batch: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose value is outside the allowed set; NULL passes."""
    return _rule_rows(
        [("domain", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals))) for c, vals in spec.allowed.items()],
        spec,
        batch,
        by,
    )


def check_max_length(batch: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose text, without trailing spaces, is longer than allowed."""
    return _rule_rows(
        [("max_length", c, F.count_if(F.char_length(F.rtrim(F.col(c))) > n)) for c, n in spec.max_length.items()],
        spec,
        batch,
        by,
    )


def check_row_rules(batch: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Not-null, domain and max-length checks in one aggregation."""
    rules = (
        [("not_null", c, F.count_if(F.col(c).isNull())) for c in spec.required]
        + [("domain", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals))) for c, vals in spec.allowed.items()]
        + [("max_length", c, F.count_if(F.char_length(F.rtrim(F.col(c))) > n)) for c, n in spec.max_length.items()]
    )
    return _rule_rows(rules, spec, batch, by)


def check_unique_key(batch: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Keys that carry two or more distinct rows within a batch.

    The batch should already be distinct, so exact repeats never count.  Keys
    with a NULL part are skipped; those rows are the not-null check's.
    """
    key = [k for k in spec.key if k not in by]
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    complete = batch.filter(present)
    repeated = complete.groupBy(*by, *key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    counted = repeated.groupBy(*by).agg(F.count(F.lit(1)).alias("violations")).filter(F.col("violations") > 0)
    return counted.select(
        *by,
        F.lit(spec.name).alias("table_name"),
        F.lit("unique").alias("rule"),
        F.lit("+".join(spec.key)).alias("column_name"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def check_foreign_key(child: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Child rows whose non-null reference has no parent row, per column.

    Each reference is an anti-join against the parent's distinct keys, so the
    parent is never collected; Spark broadcasts it only when its measured size
    allows.
    """
    parts = []
    for fk in spec.foreign_keys:
        parent_keys = parents[fk.parent].select(F.col(fk.parent_column).alias("_parent_key")).distinct()
        orphans = child.filter(F.col(fk.column).isNotNull()).join(parent_keys, F.col(fk.column) == F.col("_parent_key"), "left_anti")
        parts.append(
            orphans.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                *by, F.lit(spec.name).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(fk.column).alias("column_name"), "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_batch(batch: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """All row rules and the key rule of one table's batches."""
    return check_row_rules(batch, spec, by).unionByName(check_unique_key(batch, spec, by))


SUMMARY_CHECKS = "array<struct<rule:string,column_name:string,violations:bigint>>"


def rule_summary(batch: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """All rules of one table's batches in two aggregations.

    First per (batch, key): rows and the row-rule failures; then per batch:
    the batch's size, its repeated keys (two or more distinct rows under a
    key without NULL parts) and the summed row-rule failures.  Returns by,
    table_name, rows and ``checks``, an array of (rule, column_name,
    violations) with every rule listed, zeros included.  Both aggregations
    combine partially on the executors, so a hot key or batch is reduced
    before any shuffle.
    """
    key = [k for k in spec.key if k not in by]
    row_rules = (
        [("not_null", c, F.col(c).isNull()) for c in spec.required]
        + [("domain", c, F.col(c).isNotNull() & ~F.col(c).isin(*vals)) for c, vals in spec.allowed.items()]
        + [("max_length", c, F.char_length(F.rtrim(F.col(c))) > n) for c, n in spec.max_length.items()]
    )
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    per_key = batch.groupBy(*by, *key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(cond).alias(f"_f{i}") for i, (_, _, cond) in enumerate(row_rules)],
    )
    per_batch = per_key.groupBy(*by).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count_if((F.col("_rows") > 1) & present).cast("bigint").alias("_unique"),
        *[F.sum(f"_f{i}").cast("bigint").alias(f"_f{i}") for i in range(len(row_rules))],
    )
    checks = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_f{i}").alias("violations"))
            for i, (rule, col, _) in enumerate(row_rules)
        ],
        F.struct(F.lit("unique").alias("rule"), F.lit("+".join(spec.key)).alias("column_name"), F.col("_unique").alias("violations")),
    )
    return per_batch.select(*by, F.lit(spec.name).alias("table_name"), "rows", checks.alias("checks"))

"""Secrets in texts, and credentials whose parts only give themselves away together.

Assignments to password-like names, cloud access ids and long hexadecimal runs
are reported wherever they stand.  A login name, an opaque token or an address
means little alone; each is reported only when the parts that complete it to a
usable credential start within reach in the same text.  Everything is SQL
functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deuce.llm.staging import staged

REACH = 400
BLOCK = 256
MASK = "[secret]"
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


class Part(NamedTuple):
    """A kind of finding: ``value`` is the pattern's group that needs ``least`` characters."""

    kind: str
    pattern: str
    value: int
    least: int
    role: str
    needs: tuple[str, ...]


PARTS = (
    Part(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1, 6, "secret", (),
    ),
    Part("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier", ()),
    Part("hex", r"[0-9a-f]{24,}", 0, 24, "secret", ()),
    Part(
        "login",
        r"""\b(?i:user|username|user_id|login|client_id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
        1, 3, "identifier", ("secret",),
    ),
    Part(
        "opaque",
        r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}",
        0, 32, "secret", ("identifier",),
    ),
    Part("endpoint", r"""\b[a-z][a-z0-9+]*://[^\s"'<>]+""", 0, 8, "endpoint", ("identifier", "secret")),
)


def _blocks(items: Column, measure: Callable[[Column], Column]) -> Column:
    """``items`` in blocks of up to ``BLOCK``: structs of the items and their measure.

    Appending to an array copies it, so long lists are built block by block.
    """

    def block(k: Column) -> Column:
        own = F.slice(items, k * BLOCK + 1, BLOCK)
        return F.struct(own.alias("items"), measure(own).alias("measure"))

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), block)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rank: int, part: Part) -> Column:
    """Leftmost non-overlapping matches of one kind, in code points, end exclusive."""
    walk = F.lit(rf"(?s).*?(?:({part.pattern})|\z)")
    lengths = [F.transform(F.regexp_extract_all(text, walk, F.lit(g)), F.length) for g in (0, 1, 1 + part.value)]
    steps = F.arrays_zip(*[a.alias(n) for a, n in zip(lengths, ("whole", "match", "value"), strict=True)])

    def placed(steps: Column, start: Column) -> Column:
        return F.aggregate(
            steps,
            F.struct(start.alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda seen, step: F.struct(
                (seen["at"] + step["whole"]).alias("at"),
                F.when(
                    (step["match"] > 0) & (step["value"] >= part.least),
                    F.concat(
                        seen["spans"],
                        F.array(
                            F.struct(
                                (seen["at"] + step["whole"] - step["match"]).alias("start"),
                                F.lit(rank).alias("rank"),
                                (seen["at"] + step["whole"]).alias("end"),
                                F.lit(part.kind).alias("kind"),
                            )
                        ),
                    ),
                )
                .otherwise(seen["spans"])
                .alias("spans"),
            ),
            lambda seen: seen["spans"],
        )

    def length(steps: Column) -> Column:
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step["whole"])

    def joined(blocks: Column) -> Column:
        def start(k: Column) -> Column:
            return F.aggregate(F.slice(blocks, F.lit(1), k), F.lit(0), lambda total, block: total + block["measure"])

        return F.flatten(F.transform(blocks, lambda block, k: placed(block["items"], start(k))))

    found = _named(steps, lambda steps: _named(_blocks(steps, length), joined))
    return F.when(text.rlike(part.pattern), found).otherwise(F.array().cast(SPANS))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping ``spans``, which are in order of start, replaced by ``MASK``."""

    def last(spans: Column) -> Column:
        return F.array_max(F.transform(spans, lambda s: s["end"]))

    def covered(stretch: Column, spans: Column, start: Column) -> Column:
        """The stretch of text from ``start`` to the last end, masked."""
        return F.aggregate(
            spans,
            F.struct(start.alias("at"), F.array().cast("array<string>").alias("out")),
            lambda seen, s: F.struct(
                F.greatest(seen["at"], s["end"]).alias("at"),
                F.when(s["start"] < seen["at"], seen["out"])
                .otherwise(F.concat(seen["out"], F.array(F.substring(stretch, seen["at"] - start + 1, s["start"] - seen["at"]), F.lit(MASK))))
                .alias("out"),
            ),
            lambda seen: F.array_join(seen["out"], ""),
        )

    def joined(blocks: Column) -> Column:
        def reached(k: Column) -> Column:
            return F.aggregate(F.slice(blocks, F.lit(1), k), F.lit(0), lambda end, block: F.greatest(end, block["measure"]))

        def block_text(block: Column, k: Column) -> Column:
            return _named(
                reached(k),
                lambda start: _named(
                    F.substring(text, start + 1, F.greatest(block["measure"] - start, F.lit(0))), lambda stretch: covered(stretch, block["items"], start)
                ),
            )

        rest = F.substring(text, reached(F.size(blocks)) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, block_text), ""), rest)

    return _named(_blocks(spans, last), joined)


def _found(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, strong, weak): findings that count alone, and those that need company."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [(_spans(F.col("text"), k, p), bool(p.needs)) for k, p in enumerate(PARTS)]
    return (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .select(
            "id",
            F.xxhash64("text").alias("text_key"),
            F.array_sort(F.concat(*[c for c, weak in kinds if not weak])).alias("strong"),
            F.concat(*[c for c, weak in kinds if weak]).alias("weak"),
        )
    )


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """(id, text_key, linked): weak findings with all the parts they need within ``reach`` characters.

    Parts are joined by text and stretch of ``reach`` characters; per stretch
    and role only the first and last start matter, so a text with very many
    parts gives no more rows than parts.  A string within another finding, other than an
    address, belongs to that finding and completes nothing, so no string is two parts.
    """
    before = Window.partitionBy("id", "text_key").orderBy("span.start", F.desc("span.end"), "span.rank").rowsBetween(Window.unboundedPreceding, -1)
    role = F.create_map(*[F.lit(x) for p in PARTS for x in (p.kind, p.role)])
    needs = F.create_map(*[x for p in PARTS if p.needs for x in (F.lit(p.kind), F.array(*map(F.lit, p.needs)))])
    parts = (
        found.where("size(weak) > 0 and size(strong) + size(weak) > 1")
        .select("id", "text_key", F.explode(F.concat("strong", "weak")).alias("span"))
        .distinct()
        .withColumn("taken", F.max(F.when(F.col("span.kind") != "endpoint", F.col("span.end"))).over(before))
        .where("taken is null or taken <= span.start or span.kind = 'endpoint'")
        .withColumn("stretch", F.floor(F.col("span.start") / reach))
    )
    marks = (
        parts.groupBy("id", "text_key", role[F.col("span.kind")].alias("role"), "stretch")
        .agg(F.min("span.start").alias("low"), F.max("span.start").alias("high"))
    )
    asked = (
        parts.withColumn("needs", needs[F.col("span.kind")])
        .where("needs is not null")
        .withColumn("role", F.explode("needs"))
        .withColumn("stretch", F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)))
    )
    marks = marks.withColumnsRenamed({"id": "i", "text_key": "t", "role": "r", "stretch": "s"})
    same = F.col("id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("t")) & (F.col("role") == F.col("r")) & (F.col("stretch") == F.col("s"))
    near = (F.col("low") <= F.col("span.start") + reach) & (F.col("high") >= F.col("span.start") - reach)
    return (
        asked.join(marks, same)
        .where(near)
        .groupBy("id", "text_key", "span", "needs")
        .agg(F.count_distinct("role").alias("met"))
        .where(F.col("met") == F.size("needs"))
        .groupBy("id", "text_key")
        .agg(F.collect_list("span").alias("linked"))
    )


def _with_links(found: DataFrame, reach: int) -> DataFrame:
    found = staged(found, "secret-parts")
    linked = staged(_linked(found, reach), "linked-parts").withColumnsRenamed({"id": "i", "text_key": "t"})
    return found.join(linked, F.col("id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("t")), "left").select(
        "id", "text_key", F.col("strong").alias("base"), F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(SPANS)))).alias("spans")
    )


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Return (id, base, spans) for every row: findings that count alone, and all findings.

    A finding has start, end (code points, end exclusive) and kind; both lists
    are in order of start, then of ``PARTS``.  Kinds are matched independently
    and may overlap.  Null and empty texts have none.  Rows that repeat an id are
    judged each by its own text, and so are rows without an id.
    """
    return _with_links(_found(docs, id_col, text_col), reach).select(F.col("id").alias(id_col), "base", "spans")


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Return ``docs`` with every finding in the text replaced by ``MASK``; all rows and columns stay.

    Texts without findings are left as they are.  Only the texts that have some
    are matched with their findings.
    """
    hits = _with_links(_found(docs, id_col, text_col), reach).where("size(spans) > 0")
    hits = staged(hits.select("id", "text_key", "spans").distinct(), "secret-spans")
    text = F.col(f"row.{text_col}")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col(f"row.{id_col}").eqNullSafe(hits["id"]) & (F.xxhash64(text) == hits["text_key"])
    return (
        rows.join(hits, same, "left")
        .withColumn("masked", F.when(F.col("spans").isNull(), text).otherwise(_masked(text, F.col("spans"))))
        .select(*[F.col("masked").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
    )

"""The season-file feed: raw text rows, typed rows and untypeable cells.

The feed delivers one CSV per season, ``<prefix><season>.csv``; the season is
only in the file name.  Raw rows are kept as text with a ``file_name``
column.  ``scan_feed`` types every cell in a single pass and records which
cells failed, so the typed rows, the quarantine list and the per-file counts
all come from one scan of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deuce.functions.missing import MISSING_TOKENS, null_if_missing
from deuce.functions.parsing import parse_compact_date, parse_decimal, parse_integer

# The 49 columns of a season file, in file order.
RAW_COLUMNS = [
    "tourney_id", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date", "match_num",
    "winner_id", "winner_seed", "winner_entry", "winner_name", "winner_hand", "winner_ht", "winner_ioc", "winner_age",
    "loser_id", "loser_seed", "loser_entry", "loser_name", "loser_hand", "loser_ht", "loser_ioc", "loser_age",
    "score", "best_of", "round", "minutes",
    "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon", "w_SvGms", "w_bpSaved", "w_bpFaced",
    "l_ace", "l_df", "l_svpt", "l_1stIn", "l_1stWon", "l_2ndWon", "l_SvGms", "l_bpSaved", "l_bpFaced",
    "winner_rank", "winner_rank_points", "loser_rank", "loser_rank_points",
]

INTEGER_COLUMNS = ["match_num"]
DATE_COLUMN = "tourney_date"
NUMERIC_COLUMNS = [
    "draw_size", "winner_seed", "winner_ht", "winner_age", "loser_seed", "loser_ht", "loser_age",
    "best_of", "minutes",
    "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon", "w_SvGms", "w_bpSaved", "w_bpFaced",
    "l_ace", "l_df", "l_svpt", "l_1stIn", "l_1stWon", "l_2ndWon", "l_SvGms", "l_bpSaved", "l_bpFaced",
    "winner_rank", "winner_rank_points", "loser_rank", "loser_rank_points",
]

SEASON_PATTERN = r"([0-9]{4})"


def season_from_file_name(file_name: Column) -> Column:
    """The four-digit year in a season file's name."""
    return F.regexp_extract(file_name, SEASON_PATTERN, 1).try_cast("int")


def read_season_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headered season CSV files as text rows with their file name.

    Every column stays text.  One CSV read binds all its files to a single
    header, so files are first grouped by their header line (a scan that
    returns one row per distinct layout, a handful at most) and each layout
    is read on its own, then combined by column name.  A file without a
    header line raises ValueError.  The empty
    field is read as NULL; other missing-value tokens are handled by
    ``scan_feed``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), "value")
    is_header = F.col("value").contains("tourney_id") & F.col("value").contains("match_num") & F.col("value").contains("winner_id")
    headers = lines.groupBy("path").agg(F.min(F.when(is_header, F.col("value"))).alias("value"))
    layouts = headers.groupBy("value").agg(F.collect_set("path").alias("paths")).collect()
    unknown = sorted(p for layout in layouts if layout["value"] is None for p in layout["paths"])
    if unknown:
        raise ValueError(f"no season file header in {', '.join(unknown)}")
    frames = []
    for layout in layouts:
        raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(sorted(layout["paths"]))
        frames.append(raw.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(c) for c in RAW_COLUMNS]))
    if not frames:
        return spark.createDataFrame([], "file_name string, " + ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def season_glob(folder: str, first: int, last: int, prefix: str = "matches_", suffix: str = ".csv") -> str:
    """A path glob naming only the season files of [first, last].

    Reading through it prunes at file listing, so seasons outside the range
    are never opened.
    """
    seasons = ",".join(str(s) for s in range(first, last + 1))
    return f"{folder.rstrip('/')}/{prefix}{{{seasons}}}{suffix}"


def read_season_range_csv(spark: SparkSession, folder: str, first: int, last: int, prefix: str = "matches_") -> DataFrame:
    """Raw text rows of the season CSV files of [first, last] only."""
    if first > last:
        return spark.createDataFrame([], "file_name string, " + ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    return read_season_csv(spark, season_glob(folder, first, last, prefix))


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read raw season-file rows stored as a Parquet table of text columns."""
    return spark.read.parquet(path)


def _typed_value(name: str, cell: Column) -> Column:
    if name in INTEGER_COLUMNS:
        return parse_integer(cell)
    if name in NUMERIC_COLUMNS:
        return parse_decimal(cell)
    if name == DATE_COLUMN:
        return parse_compact_date(cell)
    return cell


_CHECKED = [c for c in RAW_COLUMNS if c in INTEGER_COLUMNS or c in NUMERIC_COLUMNS or c == DATE_COLUMN]


def _failed_cells(present: dict[str, Column], typed: dict[str, Column]) -> Column:
    """Names of the cells of a row that cannot be typed.

    A checked cell fails when it holds a value but its typed value is NULL;
    match_num also fails when missing.  Every job that sets rows aside or
    lists them uses this one rule.
    """
    return F.array_compact(
        F.array(*[F.when((present[c] | F.lit(c in INTEGER_COLUMNS)) & typed[c].isNull(), F.lit(c)) for c in _CHECKED])
    )


def scan_feed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type every cell of the raw rows in one pass.

    Returns ``file_name``, ``season``, the ``keep`` columns, the typed columns
    under their raw names and ``_failed``, the names of the cells that cannot
    be typed (empty for a good row).  Each cell is parsed once.
    """
    # No missing-value token is a number or a date, so only text cells need the tokens cleared.
    values = {c: F.col(c) if c in _CHECKED else null_if_missing(F.col(c)) for c in RAW_COLUMNS}
    # Spark compiles a projection with a lambda in short pieces. Without one, typing this many
    # cells becomes a single method too long for the JVM to compile, which takes twice the time.
    present = F.transform(F.array(*[null_if_missing(F.col(c)) for c in _CHECKED]), lambda cell: cell.isNotNull())
    typed = raw.select(
        F.col("file_name"),
        season_from_file_name(F.col("file_name")).alias("season"),
        *[F.col(k) for k in keep],
        *[_typed_value(c, cell).alias(c) for c, cell in values.items()],
        present.alias("_present"),
    )
    failed = _failed_cells({c: F.col("_present")[i] for i, c in enumerate(_CHECKED)}, {c: F.col(c) for c in _CHECKED})
    return typed.select("file_name", "season", *keep, *RAW_COLUMNS, failed.alias("_failed"))


def typed_rows(scanned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rows whose cells all type: season, ``keep`` columns, 49 typed columns."""
    return scanned.filter(F.size("_failed") == 0).select("season", *keep, *RAW_COLUMNS)


def quarantine_cells(raw: DataFrame) -> DataFrame:
    """One row per raw cell that cannot be typed.

    Columns: file_name, season, the raw text of the row's tourney_id and
    match_num, column_name and value, the raw text of the failing cell.  A
    repeated raw row gives repeated output rows.
    """
    cells = {c: null_if_missing(F.col(c)) for c in _CHECKED}
    failed = _failed_cells({c: v.isNotNull() for c, v in cells.items()}, {c: _typed_value(c, v) for c, v in cells.items()})
    flagged = raw.select("*", failed.alias("_failed")).filter(F.size("_failed") > 0)
    raw_text = F.create_map(*[x for c in _CHECKED for x in (F.lit(c), F.col(c))])
    return flagged.select(
        "file_name",
        season_from_file_name(F.col("file_name")).alias("season"),
        "tourney_id",
        "match_num",
        raw_text.alias("_raw"),
        F.explode("_failed").alias("column_name"),
    ).select("file_name", "season", "tourney_id", "match_num", "column_name", F.col("_raw")[F.col("column_name")].alias("value"))


def season_range(raw: DataFrame, first: int, last: int) -> DataFrame:
    """Raw rows of the season files whose season lies in [first, last].

    Of a feed stored by season, only those seasons' files are opened.
    """
    season = F.col("season") if "season" in raw.columns else season_from_file_name(F.col("file_name"))
    return raw.filter(season.between(first, last))


def store_by_season(raw: DataFrame, path: str) -> None:
    """Write raw rows as a Parquet feed with one partition per season, which ``season_range`` can prune.

    Rows are rebalanced by season first, so a small season gives one file and a
    large one several.
    """
    named = raw.withColumn("season", season_from_file_name(F.col("file_name")))
    named.hint("rebalance", "season").write.partitionBy("season").parquet(path)


def missing_token_audit(raw: DataFrame) -> DataFrame:
    """Count, per column and token, the cells that spell a missing value."""
    cells = F.filter(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNull(), F.lit("")).when(F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias("token"))
                for c in RAW_COLUMNS
            ]
        ),
        lambda x: x["token"].isNotNull(),
    )
    return raw.select(F.inline(cells)).groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("cells"))

"""Runnable jobs: each takes a SparkSession and the folder of the feed's
tables (``match_rows``, ``resent_rows``, ``season_files`` as Parquet) and
returns its result as a DataFrame.

Analyses build the stored tables lazily (``SeasonTables``) and never write;
warehouse jobs create a fresh warehouse under the session's checkpoint
folder, load it, and return what they read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deuce.operators import profiling
from deuce.operators.distribution import auto_bins, long_values
from deuce.operators.regression import ols_fit, regression_line, scatter_counts
from deuce.operators.reshape import unpivot_roles
from deuce.operators.versions import attribute_runs
from deuce.plans import analysis, deliveries, performance, plausibility, records, upkeep
from deuce.plans.changes import delivery_changes
from deuce.plans.details import match_details as join_details
from deuce.plans.load import FeedBatches, apply_deliveries, load_batches, load_seasons
from deuce.operators.constraints import Column, TableSpec
from deuce.plans.model import ROLES, STAT_NAMES, TABLES, player_batches, player_birth_years, season_birth_years, tournament_batches
from deuce.plans.prestige import player_prestige as prestige_of_players
from deuce.plans.serving import serve_styles as styles_of_players
from deuce.plans.tables import SeasonTables
from deuce.plans.winners import winner_predictions
from deuce.session import scratch_name, scratch_path, stage_table
from deuce.sources import feed
from deuce.warehouse.store import Warehouse, WriteStopped

RESENT = "resent"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def match_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed.read_raw_table(spark, f"{sf_dir.rstrip('/')}/match_rows.parquet")


def resent_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed.read_raw_table(spark, f"{sf_dir.rstrip('/')}/resent_rows.parquet")


def manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "season_files")


def season_tables(spark: SparkSession, sf_dir: str) -> SeasonTables:
    return SeasonTables(match_rows(spark, sf_dir))


def new_warehouse(spark: SparkSession, on_write=None) -> Warehouse:
    return Warehouse(spark, scratch_name("tennis"), TABLES, location=scratch_path(spark, "warehouse"), on_write=on_write)


def loaded_warehouse(spark: SparkSession, sf_dir: str, first: int = 1991, last: int = 2023) -> Warehouse:
    wh = new_warehouse(spark)
    load_seasons(wh, match_rows(spark, sf_dir), first, last)
    return wh


def resent_of_season(spark: SparkSession, sf_dir: str, season: int) -> DataFrame:
    """Raw rows of the re-sent file(s) of one season."""
    files = manifest(spark, sf_dir).filter((F.col("batch") == RESENT) & (F.col("season") == season)).select("file_name")
    return resent_rows(spark, sf_dir).join(F.broadcast(files), "file_name", "left_semi")


# -- the analysis table and its profiles ---------------------------------------


def match_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stored match with tournament, both players and rankings, sorted."""
    return season_tables(spark, sf_dir).details(sort=True)


def match_details_as_of_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The analysis table with player attributes of each match's own season."""
    return season_tables(spark, sf_dir).details(sort=True, as_of_season=True)


def _details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return season_tables(spark, sf_dir).stored_details()


def _role_details(spark: SparkSession, sf_dir: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Just the named columns of the analysis table, ``fields`` for both roles."""
    columns = [*keep, *[f"{tag}_{f}" for tag in analysis.ROLE_TAGS for f in fields]]
    return season_tables(spark, sf_dir).details(sort=False, columns=columns)


def profile_match_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.profile_columns(_details(spark, sf_dir))


def classify_detail_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """numeric for int and double columns, categorical for the others."""
    profile = profiling.profile_columns(_details(spark, sf_dir))
    kind = F.when(F.col("data_type").isin("int", "bigint", "double", "float", "smallint", "tinyint") | F.col("data_type").startswith("decimal"), "numeric").otherwise("categorical")
    return profile.select("column_name", kind.alias("kind"))


def describe_numeric_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.describe(_details(spark, sf_dir))


def approx_describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.describe(_details(spark, sf_dir), approx=True)


def describe_numeric_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.describe(_details(spark, sf_dir), by=["season"])


def describe_categorical_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.describe_categorical(_details(spark, sf_dir))


def approx_distinct_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.approx_distinct(_details(spark, sf_dir))


def correlation_matrix_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.correlations(_details(spark, sf_dir))


def correlation_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.correlations(_details(spark, sf_dir), by=["season"])


# -- do taller players serve more aces? ------------------------------------------


def _height_aces(spark: SparkSession, sf_dir: str, keep: Sequence[str] = ("season",)) -> DataFrame:
    return stage_table(analysis.height_aces(_role_details(spark, sf_dir, ["height", "aces"], keep), keep=keep), "height-aces")


def height_vs_aces_fits(spark: SparkSession, sf_dir: str) -> DataFrame:
    fits = ols_fit(_height_aces(spark, sf_dir), "height", "aces", ["season", "type"])
    return fits.select("season", "type", "n", "slope", "intercept")


def height_vs_aces_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    fits = ols_fit(_height_aces(spark, sf_dir), "height", "aces", ["season", "type"])
    return regression_line(fits, ["season", "type"], points=100)


def height_vs_aces_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.band(_height_aces(spark, sf_dir), "height", "aces", ["season", "type"], pad=0.0)


def height_vs_aces_scatter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scatter_counts(_height_aces(spark, sf_dir), "height", "aces", ["season", "type"])


def height_vs_aces_by_surface(spark: SparkSession, sf_dir: str) -> DataFrame:
    fits = ols_fit(_height_aces(spark, sf_dir, keep=["surface"]), "height", "aces", ["surface", "type"])
    return fits.select("surface", "type", "n", "slope", "intercept")


# -- first serves in and won -----------------------------------------------------


def _first_serve(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stage_table(analysis.first_serve(_role_details(spark, sf_dir, analysis.FIRST_SERVE)), "first-serves")


def first_serve_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.first_serve_fit(_first_serve(spark, sf_dir)).select("n", "slope", "intercept", "r")


def first_serve_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    fit = analysis.first_serve_fit(_first_serve(spark, sf_dir))
    return regression_line(fit, points=100, pad=0.05)


def first_serve_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.band(_first_serve(spark, sf_dir), "first_serve_in", "first_serve_won", [], pad=0.05)


def first_serve_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.first_serve_histograms(_first_serve(spark, sf_dir))


def first_serve_kde(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.first_serve_kde(_first_serve(spark, sf_dir))


def first_serve_scatter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scatter_counts(_first_serve(spark, sf_dir), "first_serve_in", "first_serve_won")


# -- reading and checking the feed ------------------------------------------------


def typed_match_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The feed's rows whose cells all type; staged, since Spark would type each row once to filter it and again to return it."""
    return feed.typed_rows(stage_table(feed.scan_feed(match_rows(spark, sf_dir)), "typed"))


def season_range_scan(spark: SparkSession, sf_dir: str, first: int = 2005, last: int = 2012) -> DataFrame:
    """Typed rows of a season range, from the feed stored by season: other seasons' files stay closed."""
    stored = scratch_path(spark, "feed-by-season")
    feed.store_by_season(match_rows(spark, sf_dir), stored)
    return feed.typed_rows(feed.scan_feed(feed.season_range(spark.read.parquet(stored), first, last)))


def quarantine_bad_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed.quarantine_cells(match_rows(spark, sf_dir))


def missing_token_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed.missing_token_audit(match_rows(spark, sf_dir))


def role_long_appearances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two rows per typed match row, one per player appearance."""
    typed = typed_match_scan(spark, sf_dir)
    fields = {
        "player_id": "id", "name": "name", "hand": "hand", "height": "ht", "ioc": "ioc", "age": "age",
        "seed": "seed", "entry": "entry", "rank": "rank", "rank_points": "rank_points",
    }
    roles = {}
    for tag, prefix, stat_prefix in ROLES:
        mapping = {out: f"{prefix}{raw}" for out, raw in fields.items()}
        mapping.update({stored: f"{stat_prefix}{raw}" for raw, stored in STAT_NAMES})
        roles[tag] = mapping
    return unpivot_roles(typed, roles, keep=["season", "tourney_id", "match_num"], role_column="role")


def _all_seasons(spark: SparkSession, sf_dir: str) -> FeedBatches:
    return FeedBatches(match_rows(spark, sf_dir), by=["season"], stage=True)


def _rule(spark: SparkSession, sf_dir: str, rule: str | None, table: str | None = None) -> DataFrame:
    found = _all_seasons(spark, sf_dir).violations()
    if rule:
        found = found.filter(F.col("rule") == rule)
    if table:
        found = found.filter(F.col("table_name") == table)
    return found


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rule(spark, sf_dir, "not_null").select("season", "table_name", "column_name", "violations")


def check_domain_hand(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rule(spark, sf_dir, "domain", "players").select("season", "table_name", "column_name", "violations")


def check_max_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rule(spark, sf_dir, "max_length").select("season", "table_name", "column_name", "violations")


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rule(spark, sf_dir, "unique").select("season", "table_name", "column_name", "violations")


def validate_season_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rule(spark, sf_dir, None).select("season", "table_name", "rule", "column_name", "violations")


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows of every season file whose tournament or player is not in
    the dimensions a full load stores."""
    tables = season_tables(spark, sf_dir)
    found = tables.feed.foreign_key_violations(tables.tournaments, tables.players)
    return found.select("season", "table_name", "column_name", "violations")


def season_birth_year_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return season_birth_years(typed_match_scan(spark, sf_dir)).select("season", "birth_year", F.col("ages").cast("bigint").alias("ages"))


def player_birth_year_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return player_birth_years(typed_match_scan(spark, sf_dir)).select("season", "player_id", "birth_year", F.col("ages").cast("bigint").alias("ages"))


def events_outside_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tournaments dated outside their file's season, and in how many
    seasons' files each tournament appears."""
    batches = tournament_batches(typed_match_scan(spark, sf_dir))
    files = batches.groupBy("tourney_id").agg(F.countDistinct("season").cast("bigint").alias("files"))
    outside = batches.filter(F.col("tourney_date").isNotNull() & (F.year("tourney_date") != F.col("season")))
    files = files.withColumnRenamed("tourney_id", "counted_id")
    return (
        outside.select("season", "tourney_id", "tourney_date")
        .distinct()
        .join(files, F.col("tourney_id").eqNullSafe(F.col("counted_id")))
        .select("season", "tourney_id", "tourney_date", "files")
    )


# -- the stored tables --------------------------------------------------------------


def build_tournaments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return season_tables(spark, sf_dir).tournaments


def build_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    return season_tables(spark, sf_dir).players


def build_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return season_tables(spark, sf_dir).fact("rankings")


def build_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return season_tables(spark, sf_dir).fact("matches")


def player_season_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return season_tables(spark, sf_dir).player_season_rows()


def player_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of seasons in which a player's stored attributes stayed equal."""
    history = season_tables(spark, sf_dir).player_season_rows()
    runs = attribute_runs(history, ["player_id"], "season", ["name", "hand", "height", "ioc"])
    return runs.select("player_id", "version", "first_season", "last_season", "name", "hand", "height", "ioc")


def assign_surrogate_keys(spark: SparkSession, sf_dir: str, start_after: int = 0) -> DataFrame:
    rows = season_tables(spark, sf_dir).fact_rows("matches").select("season", "tourney_id", "match_num")
    from deuce.operators.keys import assign_consecutive_ids

    return assign_consecutive_ids(rows, ["season", "tourney_id", "match_num"], "match_id", start_after)


# -- records over the stored tables ---------------------------------------------------


def head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches won each way by every pair of players, per surface and in total."""
    tables = season_tables(spark, sf_dir)
    return records.head_to_head(tables.fact_rows("matches"), tables.tournaments, tables.players)


def ranking_trajectories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each player's rank and points from tournament to tournament."""
    tables = season_tables(spark, sf_dir)
    return records.ranking_trajectories(tables.fact_rows("rankings"), tables.tournaments)


def player_careers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Career record of every player."""
    tables = season_tables(spark, sf_dir)
    return records.player_careers(tables.fact_rows("matches"), tables.fact_rows("rankings"), tables.tournaments, tables.players)


def player_prestige(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players of all eras ranked by whom they beat."""
    tables = season_tables(spark, sf_dir)
    return prestige_of_players(tables.fact_rows("matches"), tables.players)


def implausible_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored matches whose numbers cannot all be true, with the rules they break."""
    return plausibility.implausible_matches(season_tables(spark, sf_dir).fact_rows("matches"))


def winning_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each player's longest run of matches won in a row."""
    tables = season_tables(spark, sf_dir)
    return performance.winning_streaks(tables.fact_rows("matches"), tables.tournaments, tables.players)


def pressure_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break points, tie-breaks and deciding sets of every player."""
    tables = season_tables(spark, sf_dir)
    return performance.pressure_records(tables.fact_rows("matches"), tables.players)


def age_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """At what age players win most, over the rows of the accepted seasons."""
    tables = season_tables(spark, sf_dir)
    return performance.age_curve(tables.feed.typed.join(F.broadcast(tables.accepted), "season", "left_semi"))


def serve_styles(spark: SparkSession, sf_dir: str, styles: int = 5) -> DataFrame:
    """Players grouped by how they serve."""
    tables = season_tables(spark, sf_dir)
    return styles_of_players(tables.fact_rows("matches"), tables.players, styles)


def match_winner_model(spark: SparkSession, sf_dir: str, first_test_season: int = 2019) -> DataFrame:
    """The chance each player had to win, by a model of the seasons before ``first_test_season``."""
    tables = season_tables(spark, sf_dir)
    return winner_predictions(tables.fact_rows("matches"), tables.players, tables.fact_rows("rankings"), first_test_season)


def surface_speed_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Court speed: aces and first-serve points won per service point."""
    return records.surface_speed(_role_details(spark, sf_dir, ["aces", "first_serve_won", "serve_points"], ["season", "surface"]))


# -- warehouse jobs ------------------------------------------------------------------


def load_seasons_job(spark: SparkSession, sf_dir: str, first: int = 1991, last: int = 2023) -> DataFrame:
    """Load a season range into a new warehouse; the per-season report."""
    return load_seasons(new_warehouse(spark), match_rows(spark, sf_dir), first, last)


def restart_after_stop(spark: SparkSession, sf_dir: str, stop_after_writes: int = 3) -> DataFrame:
    """Stop a season load after some writes, rerun it; the finishing report."""
    writes = {"n": 0}

    def stop(table: str) -> None:
        writes["n"] += 1
        if writes["n"] > stop_after_writes:
            raise WriteStopped(f"stopped before write {writes['n']} ({table})")

    wh = new_warehouse(spark, on_write=stop)
    try:
        load_seasons(wh, match_rows(spark, sf_dir))
    except WriteStopped:
        pass
    wh.on_write = None
    return load_seasons(wh, match_rows(spark, sf_dir))


def _resent_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return manifest(spark, sf_dir).filter(F.col("batch") == RESENT)


def current_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """A warehouse of all seasons with the re-sent files applied in arrival order."""
    wh = loaded_warehouse(spark, sf_dir)
    resent = _resent_deliveries(spark, sf_dir)
    rows = deliveries.delivered_rows(resent, match_rows(spark, sf_dir), resent_rows(spark, sf_dir))
    apply_deliveries(wh, rows, resent)
    return wh


def reload_resent_seasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all seasons, then apply the re-sent files in arrival order."""
    return current_warehouse(spark, sf_dir).table("matches")


def resent_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored record that a re-sent file added, removed or altered, file by file."""
    resent = _resent_deliveries(spark, sf_dir)
    rows = deliveries.delivered_rows(resent, match_rows(spark, sf_dir), resent_rows(spark, sf_dir))
    return delivery_changes(loaded_warehouse(spark, sf_dir), rows, resent)


def stored_details(warehouse: Warehouse, sort: bool = True) -> DataFrame:
    """The analysis table of what a warehouse holds now; all analyses take it."""
    names = ("matches", "tournaments", "players", "rankings")
    return join_details(*[warehouse.table(n) for n in names], sort=sort)


def store_analysis(warehouse: Warehouse, folder: str) -> None:
    """Analyse what a warehouse holds now, and write each result as a Parquet table of ``folder``."""
    details = stage_table(stored_details(warehouse, sort=False), "details")
    for name, result in analysis.full_analysis(details).items():
        result.write.parquet(f"{folder}/{name}")


def analyze_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the whole analysis on the stored warehouse after the re-sent files; the analysis table."""
    wh = current_warehouse(spark, sf_dir)
    store_analysis(wh, scratch_path(spark, "analysis"))
    return stored_details(wh)


def _players_batch_of(spark: SparkSession, sf_dir: str, season: int) -> DataFrame:
    typed = feed.typed_rows(feed.scan_feed(resent_of_season(spark, sf_dir, season)))
    return player_batches(typed).drop("season")


def reload_players_cascade(spark: SparkSession, sf_dir: str, season: int = 2022) -> DataFrame:
    """Reload one re-sent season's players with cascading deletes."""
    wh = loaded_warehouse(spark, sf_dir)
    upkeep.reload_players(wh, _players_batch_of(spark, sf_dir, season), cascade=True)
    return wh.table("matches")


def replace_by_key(spark: SparkSession, sf_dir: str, season: int = 2016) -> DataFrame:
    """Upsert the players batch of a re-sent season into the stored players."""
    wh = loaded_warehouse(spark, sf_dir)
    upkeep.upsert_dimension(wh, "players", _players_batch_of(spark, sf_dir, season))
    return wh.table("players")


def replace_partition(spark: SparkSession, sf_dir: str, seasons: Sequence[int] = (2004, 2016, 2022)) -> DataFrame:
    """Replace stored seasons of matches by the re-sent files' batches."""
    wh = loaded_warehouse(spark, sf_dir)
    files = manifest(spark, sf_dir).filter((F.col("batch") == RESENT) & F.col("season").isin(list(seasons))).select("file_name")
    rows = resent_rows(spark, sf_dir).join(F.broadcast(files), "file_name", "left_semi")
    batches = FeedBatches(rows, by=["season"]).batches["matches"]
    upkeep.replace_seasons(wh, "matches", batches, seasons)
    return wh.table("matches")


def table_append(spark: SparkSession, sf_dir: str, first: int = 1991, last: int = 2022, season: int = 2023) -> DataFrame:
    """Append one new season's rankings to a table loaded up to the season before."""
    wh = loaded_warehouse(spark, sf_dir, first, last)
    upkeep.append_season(wh, "rankings", FeedBatches(feed.season_range(match_rows(spark, sf_dir), season, season)), season)
    return wh.table("rankings")


def delete_cascade(spark: SparkSession, sf_dir: str, player_ids: Sequence[str] = ("4900007",)) -> DataFrame:
    """Delete players with their matches and rankings; rows left per season."""
    wh = loaded_warehouse(spark, sf_dir)
    ids = spark.createDataFrame([(p,) for p in player_ids], "player_id string")
    upkeep.delete_players(wh, ids)
    parts = [wh.table(t).groupBy("season").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(t).alias("table_name"), "season", "rows") for t in ("matches", "rankings")]
    return parts[0].unionByName(parts[1])


def warehouse_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the warehouse (twice: the second call must change nothing),
    load it, and report the declared schemas of its four tables."""
    wh = new_warehouse(spark)
    wh.create()
    load_seasons(wh, match_rows(spark, sf_dir))
    wh.create()
    return wh.describe()


def warehouse_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop a loaded warehouse; the tables left afterwards (none)."""
    wh = loaded_warehouse(spark, sf_dir)
    wh.drop()
    wh.drop()
    return spark.createDataFrame([(t,) for t in wh.table_names()], "table_name string")


# A user query against the stored tables: per season, matches, tournaments,
# players seen and the share of matches with serve statistics.
SEASON_SUMMARY_SQL = """
SELECT m.season,
       COUNT(*) AS matches,
       COUNT(DISTINCT m.tourney_id) AS tournaments,
       COUNT(DISTINCT p.player_id) AS winners,
       AVG(CASE WHEN m.winner_aces IS NULL THEN 0.0 ELSE 1.0 END) AS with_stats,
       AVG(m.minutes) AS avg_minutes
FROM matches m
JOIN tournaments t ON t.tourney_id = m.tourney_id
JOIN players p ON p.player_id = m.winner_id
GROUP BY m.season
"""


def sql_query_scan(spark: SparkSession, sf_dir: str, query: str = SEASON_SUMMARY_SQL) -> DataFrame:
    """Run SQL against a warehouse loaded with all seasons and the re-sent files."""
    return current_warehouse(spark, sf_dir).sql(query)


# A user-defined table added to the load: each player's serve totals per season.
PLAYER_SEASON_SERVE = TableSpec(
    name="player_season_serve",
    columns=(
        Column("season", "int", True),
        Column("player_id", "string", True),
        Column("matches", "bigint"),
        Column("aces", "bigint"),
        Column("double_faults", "bigint"),
        Column("serve_points", "bigint"),
        Column("first_serve_in", "bigint"),
        Column("first_serve_won", "bigint"),
    ),
    key=("season", "player_id"),
    max_length={"player_id": 15},
    partition_by=("season",),
)


def player_season_serve(typed: DataFrame) -> DataFrame:
    """Per season and player: matches played and serve totals, both roles."""
    stats = ["aces", "double_faults", "serve_points", "first_serve_in", "first_serve_won"]
    raw_names = dict((stored, raw) for raw, stored in STAT_NAMES)
    roles = {tag: {"player_id": f"{prefix}id", **{s: f"{stat_prefix}{raw_names[s]}" for s in stats}} for tag, prefix, stat_prefix in ROLES}
    rows = unpivot_roles(typed.dropDuplicates(), roles, keep=["season"], role_column=None)
    return rows.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("matches"), *[F.sum(F.bround(s, 0)).cast("bigint").alias(s) for s in stats]
    )


def custom_table_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all seasons, then run a user-defined table job over the accepted
    seasons' typed rows; returns the table it stored."""
    wh = new_warehouse(spark)
    typed = FeedBatches(match_rows(spark, sf_dir), by=["season"], stage=True)
    report = load_batches(wh, typed)
    job = upkeep.TableJob(PLAYER_SEASON_SERVE, player_season_serve)
    job.run(wh, typed, report.filter(F.col("status") == "loaded").select("season"))
    return wh.table("player_season_serve")


def file_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return deliveries.file_load_report(manifest(spark, sf_dir), match_rows(spark, sf_dir), resent_rows(spark, sf_dir))


def current_delivery_per_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    return deliveries.current_delivery_per_season(manifest(spark, sf_dir), match_rows(spark, sf_dir), resent_rows(spark, sf_dir))


def stream_season_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the delivery manifest into a new warehouse; the final players."""
    from deuce.streaming import stream_into_warehouse

    wh = new_warehouse(spark)
    stream_into_warehouse(
        spark,
        f"{sf_dir.rstrip('/')}/season_files*.parquet",
        match_rows(spark, sf_dir),
        resent_rows(spark, sf_dir),
        wh,
        scratch_path(spark, "stream-checkpoint"),
    )
    return wh.table("players")


def stream_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the delivery manifest into per-file load reports."""
    from deuce.streaming import stream_load_reports

    return stream_load_reports(
        spark,
        f"{sf_dir.rstrip('/')}/season_files*.parquet",
        match_rows(spark, sf_dir),
        resent_rows(spark, sf_dir),
        scratch_path(spark, "load-reports"),
        scratch_path(spark, "report-checkpoint"),
    )


__all__ = [name for name in dir() if not name.startswith("_")]

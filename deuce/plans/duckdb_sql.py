"""The jobs' results restated as DuckDB SQL over the same tables.

Tests run these statements with the tables registered as views under their
own names (``match_rows``, ``resent_rows``, ``season_files``) and compare
with the Spark jobs.  The statements share common table expressions that
restate the load: typing, the four season batches, the rule checks, the
accepted seasons and the latest-season-wins tables.  They are written for
clarity, not speed.
"""

from __future__ import annotations

from collections.abc import Sequence

from deuce.functions.missing import MISSING_TOKENS
from deuce.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, LARGEST_NUMBER
from deuce.functions.scores import SET_PATTERN
from deuce.plans.details import DETAIL_COLUMNS
from deuce.plans.model import ROLES, STAT_NAMES, TABLES
from deuce.sources.feed import DATE_COLUMN, INTEGER_COLUMNS, NUMERIC_COLUMNS, RAW_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_DEC = DECIMAL_PATTERN
_INT = INTEGER_PATTERN
_STATS = [f"{tag}_{stored}" for tag, _, _ in ROLES for _, stored in STAT_NAMES]
_NUMERIC_DETAILS = [c for c in DETAIL_COLUMNS if c not in (
    "tourney_name", "tourney_level", "tourney_date", "surface", "winner_name", "winner_hand", "winner_ioc",
    "loser_name", "loser_hand", "loser_ioc", "score", "round")]
_CATEGORICAL_DETAILS = [c for c in DETAIL_COLUMNS if c not in _NUMERIC_DETAILS]


def _q(name: str) -> str:
    return '"' + name + '"'


def _typed(c: str) -> str:
    if c in INTEGER_COLUMNS:
        return f"CASE WHEN regexp_full_match({_q(c)}, '{_INT}') THEN TRY_CAST({_q(c)} AS INTEGER) END"
    if c in NUMERIC_COLUMNS:
        number = f"TRY_CAST({_q(c)} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({_q(c)}, '{_DEC}') AND abs({number}) <= {LARGEST_NUMBER} THEN {number} END"
    if c == DATE_COLUMN:
        return f"CASE WHEN regexp_full_match({_q(c)}, '[0-9]{{8}}') THEN CAST(TRY_STRPTIME({_q(c)}, '%Y%m%d') AS DATE) END"
    return _q(c)


def _fails(c: str) -> str | None:
    if c in INTEGER_COLUMNS:
        return f"({_q(c)} IS NULL OR NOT regexp_full_match({_q(c)}, '{_INT}') OR TRY_CAST({_q(c)} AS INTEGER) IS NULL)"
    if c in NUMERIC_COLUMNS:
        return f"({_q(c)} IS NOT NULL AND ({_typed(c)}) IS NULL)"
    if c == DATE_COLUMN:
        return f"({_q(c)} IS NOT NULL AND (NOT regexp_full_match({_q(c)}, '[0-9]{{8}}') OR TRY_STRPTIME({_q(c)}, '%Y%m%d') IS NULL))"
    return None


def _fit(c: str, table: str) -> str:
    limit = TABLES[table].max_length.get(c)
    if limit is None:
        return _q(c)
    return f"CASE WHEN length({_q(c)}) > {limit} AND length(rtrim({_q(c)})) <= {limit} THEN substr({_q(c)}, 1, {limit}) ELSE {_q(c)} END"


def _cols(cols: Sequence[str]) -> str:
    return ", ".join(_q(c) for c in cols)


def feed_ctes(p: str, source: str, extra: Sequence[str] = ()) -> str:
    """CTEs ``{p}clean``, ``{p}scan``, ``{p}typed`` over raw rows of ``source``."""
    ex = "".join(f"{_q(e)}, " for e in extra)
    cleaned = ", ".join(f"CASE WHEN {_q(c)} IN ({_TOKENS}) THEN NULL ELSE {_q(c)} END AS {_q(c)}" for c in RAW_COLUMNS)
    fails = " OR ".join(f for f in (_fails(c) for c in RAW_COLUMNS) if f)
    typed = ", ".join(f"{_typed(c)} AS {_q(c)}" for c in RAW_COLUMNS)
    return f"""{p}clean AS (
  SELECT file_name, CAST(regexp_extract(file_name, '([0-9]{{4}})', 1) AS INTEGER) AS season, {ex}{cleaned}
  FROM ({source}) AS src),
{p}scan AS (SELECT file_name, season, {ex}{typed}, ({fails}) AS bad FROM {p}clean),
{p}typed AS (SELECT season, {ex}{_cols(RAW_COLUMNS)} FROM {p}scan WHERE NOT bad)"""


def _roles_union(p: str, by: Sequence[str], fields: Sequence[tuple[str, str]]) -> str:
    parts = []
    for _, prefix, _ in ROLES:
        sel = ", ".join(f"{(prefix + raw) if raw.startswith('@') is False else raw[1:]} AS {_q(out)}" for out, raw in fields)
        parts.append(f"SELECT {_cols(by)}, {sel} FROM {p}typed")
    return " UNION ALL ".join(parts)


def batch_ctes(p: str, by: Sequence[str]) -> str:
    """Season-batch CTEs ``{p}tb``, ``{p}pb``, ``{p}rb``, ``{p}mb`` and
    checks ``{p}viol``, ``{p}rows``, ``{p}report``, ``{p}accepted``."""
    b = _cols(by)
    apps = _roles_union(p, by, [("player_id", "id"), ("name", "name"), ("hand", "hand"), ("height", "ht"), ("ioc", "ioc"), ("age", "age")])
    ranks = _roles_union(p, by, [("tourney_id", "@tourney_id"), ("player_id", "id"), ("rank", "rank"), ("points", "rank_points")])
    stats = ", ".join(
        f"CAST(round_even({stat_prefix}{raw}, 0) AS INTEGER) AS {tag}_{stored}"
        for tag, _, stat_prefix in ROLES
        for raw, stored in STAT_NAMES
    )
    batches = {"tournaments": f"{p}tb", "players": f"{p}pb", "rankings": f"{p}rb", "matches": f"{p}mb"}
    checks = []
    for name, rel in batches.items():
        spec = TABLES[name]
        for c in spec.required:
            checks.append(f"SELECT {b}, '{name}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, count(*) AS violations FROM {rel} WHERE {_q(c)} IS NULL GROUP BY {b}")
        for c, vals in spec.allowed.items():
            allowed = ", ".join(f"'{v}'" for v in vals)
            checks.append(f"SELECT {b}, '{name}', 'domain', '{c}', count(*) FROM {rel} WHERE {_q(c)} IS NOT NULL AND {_q(c)} NOT IN ({allowed}) GROUP BY {b}")
        for c, n in spec.max_length.items():
            checks.append(f"SELECT {b}, '{name}', 'max_length', '{c}', count(*) FROM {rel} WHERE length(rtrim({_q(c)})) > {n} GROUP BY {b}")
        key = [k for k in spec.key if k not in by]
        nn = " AND ".join(f"{_q(k)} IS NOT NULL" for k in key)
        checks.append(
            f"SELECT {b}, '{name}', 'unique', '{'+'.join(spec.key)}', count(*) FROM "
            f"(SELECT {b}, {_cols(key)} FROM {rel} WHERE {nn} GROUP BY ALL HAVING count(*) > 1) GROUP BY {b}"
        )
    viol = " UNION ALL ".join(checks)
    sizes = ", ".join(f"(SELECT count(*) FROM {rel} x WHERE {' AND '.join(f'x.{_q(c)} IS NOT DISTINCT FROM r.{_q(c)}' for c in by)}) AS {name}" for name, rel in batches.items())
    return f"""{p}tb AS (SELECT DISTINCT {b}, tourney_id, tourney_name, tourney_level, tourney_date, surface,
    CAST(round_even(draw_size, 0) AS INTEGER) AS draw_size FROM {p}typed),
{p}apps AS ({apps}),
{p}yc AS (SELECT {b}, CAST(season - floor(age) AS INTEGER) AS birth_year, count(*) AS c FROM {p}apps WHERE age IS NOT NULL GROUP BY ALL),
{p}modes AS (SELECT {b}, birth_year, ages FROM (
    SELECT *, row_number() OVER (PARTITION BY {b} ORDER BY c DESC, birth_year ASC) AS rn, sum(c) OVER (PARTITION BY {b}) AS ages FROM {p}yc) WHERE rn = 1),
{p}pb AS (SELECT p.*, m.birth_year FROM (SELECT DISTINCT {b}, player_id, name, hand, height, ioc FROM {p}apps) p LEFT JOIN {p}modes m USING ({b})),
{p}rb AS (SELECT DISTINCT * FROM ({ranks})),
{p}mb AS (SELECT DISTINCT {b}, tourney_id, match_num, winner_id, loser_id, score, CAST(round_even(best_of, 0) AS INTEGER) AS best_of,
    round, CAST(round_even(minutes, 0) AS INTEGER) AS minutes, {stats} FROM {p}typed),
{p}viol AS (SELECT * FROM ({viol}) WHERE violations > 0),
{p}rows AS (SELECT {b}, count(*) AS raw_rows, count(*) FILTER (WHERE bad) AS bad_rows FROM {p}scan GROUP BY {b}),
{p}report AS (SELECT r.*, coalesce((SELECT sum(violations) FROM {p}viol v WHERE {' AND '.join(f'v.{_q(c)} IS NOT DISTINCT FROM r.{_q(c)}' for c in by)}), 0) AS violations,
    {sizes} FROM {p}rows r),
{p}accepted AS (SELECT {b} FROM {p}report WHERE bad_rows = 0 AND violations = 0)"""


def season_tables_ctes(p: str = "", source: str = "SELECT * FROM match_rows") -> str:
    """The load of every season of ``source`` (raw rows): stored tables as
    CTEs ``{p}tournaments``, ``{p}players``, ``{p}matches``, ``{p}rankings``."""
    t, pl = TABLES["tournaments"], TABLES["players"]
    tcols = ", ".join(f"{_fit(c, 'tournaments')} AS {_q(c)}" for c in t.batch_columns)
    pcols = ", ".join(f"{_fit(c, 'players')} AS {_q(c)}" for c in pl.batch_columns)
    mcols = ", ".join(f"{_fit(c, 'matches')} AS {_q(c)}" for c in TABLES["matches"].batch_columns)
    rcols = ", ".join(f"{_fit(c, 'rankings')} AS {_q(c)}" for c in TABLES["rankings"].batch_columns)
    return f"""{feed_ctes(p, source)},
{batch_ctes(p, ['season'])},
{p}tournaments AS (SELECT {tcols} FROM (SELECT *, row_number() OVER (PARTITION BY tourney_id ORDER BY season DESC) AS rn
    FROM {p}tb WHERE season IN (SELECT season FROM {p}accepted)) WHERE rn = 1),
{p}players AS (SELECT {pcols} FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season DESC) AS rn
    FROM {p}pb WHERE season IN (SELECT season FROM {p}accepted)) WHERE rn = 1),
{p}psr AS (SELECT season, {pcols} FROM {p}pb WHERE season IN (SELECT season FROM {p}accepted)),
{p}matches AS (SELECT CAST(row_number() OVER (ORDER BY season, tourney_id, match_num) AS BIGINT) AS match_id, {mcols}
    FROM {p}mb WHERE season IN (SELECT season FROM {p}accepted)),
{p}rankings AS (SELECT CAST(row_number() OVER (ORDER BY season, tourney_id, player_id) AS BIGINT) AS ranking_id, {rcols}
    FROM {p}rb WHERE season IN (SELECT season FROM {p}accepted))"""


def details_cte(p: str = "", as_of_season: bool = False) -> str:
    """``{p}details``: the 42-column analysis table with match_num kept for sorting."""
    players = f"{p}psr" if as_of_season else f"{p}players"
    role_join = []
    for tag, _, _ in ROLES:
        cond = f"{tag[0]}p.player_id = m.{tag}_id" + (f" AND {tag[0]}p.season = m.season" if as_of_season else "")
        role_join.append(f"JOIN {players} {tag[0]}p ON {cond}")
    for tag, _, _ in ROLES:
        role_join.append(f"LEFT JOIN {p}rankings {tag[0]}r ON {tag[0]}r.player_id = m.{tag}_id AND {tag[0]}r.tourney_id = m.tourney_id AND {tag[0]}r.season = m.season")
    sel = ["t.tourney_name", "t.tourney_level", "t.tourney_date", "t.surface", "t.draw_size", "m.season"]
    for tag, _, _ in ROLES:
        a = tag[0] + "p"
        sel += [f"{a}.name AS {tag}_name", f"{a}.hand AS {tag}_hand", f"{a}.height AS {tag}_height", f"{a}.ioc AS {tag}_ioc", f"{a}.birth_year AS {tag}_birth_year"]
    sel += ["m.score", "m.best_of", "m.round", "m.minutes"] + [f"m.{s}" for s in _STATS]
    sel += ["wr.rank AS winner_rank", "wr.points AS winner_points", "lr.rank AS loser_rank", "lr.points AS loser_points", "m.match_num AS _match_num", "m.tourney_id AS _tourney_id"]
    return f"""{p}details AS (SELECT {', '.join(sel)} FROM {p}matches m JOIN {p}tournaments t ON t.tourney_id = m.tourney_id
    {' '.join(role_join)})"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_LOAD = season_tables_ctes()
_DETAILS = details_cte()
_DETAIL_COLS = _cols(DETAIL_COLUMNS)

MATCH_DETAILS_SQL = _with(_LOAD, _DETAILS) + f"SELECT {_DETAIL_COLS} FROM details ORDER BY tourney_date NULLS LAST, _match_num, _tourney_id, season"
MATCH_DETAILS_AS_OF_SEASON_SQL = _with(_LOAD, details_cte(as_of_season=True)) + f"SELECT {_DETAIL_COLS} FROM details ORDER BY tourney_date NULLS LAST, _match_num, _tourney_id, season"

TYPED_MATCH_SCAN_SQL = _with(feed_ctes("", "SELECT * FROM match_rows")) + "SELECT * FROM typed"
SEASON_RANGE_SCAN_SQL = _with(feed_ctes("", "SELECT * FROM match_rows")) + "SELECT * FROM typed WHERE season BETWEEN 2005 AND 2012"

QUARANTINE_BAD_ROWS_SQL = "WITH " + feed_ctes("", "SELECT * FROM match_rows") + ",\n" + "cells AS (" + " UNION ALL ".join(
    f"SELECT r.file_name, c.season, r.tourney_id, r.match_num, '{col}' AS column_name, r.{_q(col)} AS value, {_fails(col).replace(_q(col), 'c.' + _q(col))} AS f FROM (SELECT *, row_number() OVER () AS rid FROM match_rows) r JOIN (SELECT *, row_number() OVER () AS rid FROM clean) c USING (rid)"
    for col in RAW_COLUMNS if _fails(col)
) + ")\nSELECT file_name, season, tourney_id, match_num, column_name, value FROM cells WHERE f"

MISSING_TOKEN_AUDIT_SQL = "SELECT column_name, token, count(*) AS cells FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN {_q(c)} IS NULL THEN '' WHEN {_q(c)} IN ({_TOKENS}) THEN {_q(c)} END AS token FROM match_rows"
    for c in RAW_COLUMNS
) + ") WHERE token IS NOT NULL GROUP BY ALL"

ROLE_LONG_APPEARANCES_SQL = _with(feed_ctes("", "SELECT * FROM match_rows")) + " UNION ALL ".join(
    f"""SELECT season, tourney_id, match_num, '{tag}' AS role, {prefix}id AS player_id, {prefix}name AS name, {prefix}hand AS hand,
    {prefix}ht AS height, {prefix}ioc AS ioc, {prefix}age AS age, {prefix}seed AS seed, {prefix}entry AS entry, {prefix}rank AS rank,
    {prefix}rank_points AS rank_points, {', '.join(f'{_q(sp + raw)} AS {stored}' for raw, stored in STAT_NAMES)} FROM typed"""
    for tag, prefix, sp in ROLES
)

_ALL_SEASONS = _with(feed_ctes("", "SELECT * FROM match_rows"), batch_ctes("", ["season"]))
VALIDATE_SEASON_BATCHES_SQL = _ALL_SEASONS + "SELECT season, table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM viol"
CHECK_NOT_NULL_SQL = _ALL_SEASONS + "SELECT season, table_name, column_name, CAST(violations AS BIGINT) AS violations FROM viol WHERE rule = 'not_null'"
CHECK_DOMAIN_HAND_SQL = _ALL_SEASONS + "SELECT season, table_name, column_name, CAST(violations AS BIGINT) AS violations FROM viol WHERE rule = 'domain'"
CHECK_MAX_LENGTH_SQL = _ALL_SEASONS + "SELECT season, table_name, column_name, CAST(violations AS BIGINT) AS violations FROM viol WHERE rule = 'max_length'"
CHECK_UNIQUE_KEYS_SQL = _ALL_SEASONS + "SELECT season, table_name, column_name, CAST(violations AS BIGINT) AS violations FROM viol WHERE rule = 'unique'"

SEASON_BIRTH_YEAR_MODE_SQL = _ALL_SEASONS + "SELECT s.season, m.birth_year, CAST(coalesce(m.ages, 0) AS BIGINT) AS ages FROM (SELECT DISTINCT season FROM typed) s LEFT JOIN modes m USING (season)"

PLAYER_BIRTH_YEAR_MODE_SQL = _ALL_SEASONS + """, pyc AS (SELECT season, player_id, CAST(season - floor(age) AS INTEGER) AS birth_year, count(age) AS c
    FROM apps WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT season, player_id, birth_year, CAST(ages AS BIGINT) AS ages FROM (
  SELECT season, player_id, CASE WHEN c > 0 THEN birth_year END AS birth_year, sum(c) OVER (PARTITION BY season, player_id) AS ages,
    row_number() OVER (PARTITION BY season, player_id ORDER BY c DESC, birth_year ASC NULLS LAST) AS rn FROM pyc) WHERE rn = 1"""

EVENTS_OUTSIDE_SEASON_SQL = _ALL_SEASONS + """SELECT DISTINCT o.season, o.tourney_id, o.tourney_date, f.files FROM tb o
JOIN (SELECT tourney_id, CAST(count(DISTINCT season) AS BIGINT) AS files FROM tb GROUP BY tourney_id) f ON o.tourney_id IS NOT DISTINCT FROM f.tourney_id
WHERE o.tourney_date IS NOT NULL AND year(o.tourney_date) <> o.season"""

LOAD_SEASONS_SQL = _with(_LOAD) + """SELECT season, CASE WHEN bad_rows = 0 AND violations = 0 THEN 'loaded' ELSE 'rejected' END AS status,
  CAST(bad_rows AS BIGINT) AS bad_rows, CAST(violations AS BIGINT) AS violations, CAST(tournaments AS BIGINT) AS tournaments,
  CAST(players AS BIGINT) AS players, CAST(rankings AS BIGINT) AS rankings, CAST(matches AS BIGINT) AS matches FROM report"""

BUILD_TOURNAMENTS_SQL = _with(_LOAD) + "SELECT * FROM tournaments"
BUILD_PLAYERS_SQL = _with(_LOAD) + "SELECT * FROM players"
BUILD_MATCHES_SQL = _with(_LOAD) + "SELECT * FROM matches"
BUILD_RANKINGS_SQL = _with(_LOAD) + "SELECT * FROM rankings"
PLAYER_SEASON_ROWS_SQL = _with(_LOAD) + "SELECT * FROM psr"
ASSIGN_SURROGATE_KEYS_SQL = _with(_LOAD) + "SELECT match_id, season, tourney_id, match_num FROM matches"

PLAYER_VERSIONS_SQL = _with(_LOAD) + """, flagged AS (
  SELECT *, CASE WHEN lag(season) OVER w IS NULL
      OR name IS DISTINCT FROM lag(name) OVER w OR hand IS DISTINCT FROM lag(hand) OVER w
      OR height IS DISTINCT FROM lag(height) OVER w OR ioc IS DISTINCT FROM lag(ioc) OVER w THEN 1 ELSE 0 END AS s
  FROM psr WINDOW w AS (PARTITION BY player_id ORDER BY season)),
numbered AS (SELECT *, CAST(sum(s) OVER (PARTITION BY player_id ORDER BY season ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM flagged)
SELECT player_id, version, min(season) AS first_season, max(season) AS last_season, any_value(name) AS name, any_value(hand) AS hand,
  any_value(height) AS height, any_value(ioc) AS ioc FROM numbered GROUP BY player_id, version"""

CHECK_FOREIGN_KEYS_SQL = _with(_LOAD) + """SELECT season, table_name, column_name, CAST(count(*) AS BIGINT) AS violations FROM (
  SELECT season, 'matches' AS table_name, 'tourney_id' AS column_name FROM mb WHERE tourney_id IS NOT NULL AND tourney_id NOT IN (SELECT tourney_id FROM tournaments)
  UNION ALL SELECT season, 'matches', 'winner_id' FROM mb WHERE winner_id IS NOT NULL AND winner_id NOT IN (SELECT player_id FROM players)
  UNION ALL SELECT season, 'matches', 'loser_id' FROM mb WHERE loser_id IS NOT NULL AND loser_id NOT IN (SELECT player_id FROM players)
  UNION ALL SELECT season, 'rankings', 'tourney_id' FROM rb WHERE tourney_id IS NOT NULL AND tourney_id NOT IN (SELECT tourney_id FROM tournaments)
  UNION ALL SELECT season, 'rankings', 'player_id' FROM rb WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players)
) GROUP BY ALL"""

DELETE_CASCADE_SQL = _with(_LOAD) + """SELECT 'matches' AS table_name, season, CAST(count(*) AS BIGINT) AS rows FROM matches
  WHERE winner_id <> '4900007' AND loser_id <> '4900007' GROUP BY season
UNION ALL SELECT 'rankings', season, CAST(count(*) AS BIGINT) FROM rankings WHERE player_id <> '4900007' GROUP BY season"""

# -- analyses over the details ----------------------------------------------------------

_AN = _with(_LOAD, _DETAILS)


def _types() -> dict[str, str]:
    types = {}
    for c in DETAIL_COLUMNS:
        if c == "tourney_date":
            types[c] = "date"
        elif c in ("winner_height", "loser_height", "winner_rank", "winner_points", "loser_rank", "loser_points"):
            types[c] = "double"
        elif c in _NUMERIC_DETAILS:
            types[c] = "int"
        else:
            types[c] = "string"
    return types


PROFILE_MATCH_DETAILS_SQL = _AN + " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, CAST(count({_q(c)}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS rows FROM details"
    for i, (c, t) in enumerate(_types().items())
)

CLASSIFY_DETAIL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'numeric' if c in _NUMERIC_DETAILS else 'categorical'}' AS kind" for c in DETAIL_COLUMNS
)


def _describe(by: Sequence[str], columns: Sequence[str]) -> str:
    b = "".join(f"{c}, " for c in by)
    g = f" GROUP BY {', '.join(by)}" if by else ""
    return " UNION ALL ".join(
        f"""SELECT {b}'{c}' AS column_name, CAST(count({_q(c)}) AS BIGINT) AS count, avg({_q(c)}) AS mean, stddev_samp({_q(c)}) AS std,
  CAST(min({_q(c)}) AS DOUBLE) AS min, quantile_cont({_q(c)}, 0.25) AS q25, quantile_cont({_q(c)}, 0.5) AS q50,
  quantile_cont({_q(c)}, 0.75) AS q75, CAST(max({_q(c)}) AS DOUBLE) AS max FROM details{g}"""
        for c in columns
    )


DESCRIBE_NUMERIC_DETAILS_SQL = _AN + _describe([], _NUMERIC_DETAILS)
DESCRIBE_NUMERIC_BY_SEASON_SQL = _AN + _describe(["season"], [c for c in _NUMERIC_DETAILS if c != "season"])

DESCRIBE_CATEGORICAL_DETAILS_SQL = _AN + ", vals AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({_q(c)} AS VARCHAR) AS value FROM details" for c in _CATEGORICAL_DETAILS
) + "), names AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name" for c in _CATEGORICAL_DETAILS) + """),
counted AS (SELECT column_name, value, count(*) AS n FROM vals WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rn,
  sum(n) OVER (PARTITION BY column_name) AS total, count(*) OVER (PARTITION BY column_name) AS d FROM counted)
SELECT names.column_name, CAST(coalesce(total, 0) AS BIGINT) AS count, CAST(coalesce(d, 0) AS BIGINT) AS distinct_values,
  value AS top, CAST(n AS BIGINT) AS freq FROM names LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (column_name)"""


def _correlations(by: Sequence[str], columns: Sequence[str]) -> str:
    b = "".join(f"{c}, " for c in by)
    longs = " UNION ALL ".join(f"SELECT rid, {b}'{c}' AS col, CAST({_q(c)} AS DOUBLE) AS v FROM d" for c in columns)
    on = " AND ".join(["a.rid = b.rid"] + [f"a.{c} = b.{c}" for c in by])
    bsel = "".join(f"a.{c}, " for c in by)
    grid = "".join(f"{c}, " for c in by)
    return f""", d AS (SELECT *, row_number() OVER () AS rid FROM details),
l AS ({longs}),
pairs AS (SELECT {bsel}a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y FROM l a JOIN l b ON {on} WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
stats AS (SELECT {grid}col_a, col_b, CAST(count(*) AS BIGINT) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy FROM pairs GROUP BY ALL),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in columns)}]) AS col),
allpairs AS (SELECT DISTINCT {"".join(f"g.{c}, " for c in by)}a.col AS col_a, b.col AS col_b FROM {f"(SELECT DISTINCT {', '.join(by)} FROM details) g," if by else ""}
  names a, names b)
SELECT {"".join(f"allpairs.{c}, " for c in by)}allpairs.col_a, allpairs.col_b, coalesce(n, 0) AS n,
  CASE WHEN sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
FROM allpairs LEFT JOIN stats USING ({", ".join([*by, "col_a", "col_b"])})"""


CORRELATION_MATRIX_DETAILS_SQL = _AN.rstrip("\n") + _correlations([], _NUMERIC_DETAILS)
CORRELATION_BY_SEASON_SQL = _AN.rstrip("\n") + _correlations(["season"], [c for c in _NUMERIC_DETAILS if c != "season"])

_HA = _AN.rstrip("\n") + """, ha AS (
  SELECT season, surface, winner_height AS height, winner_aces AS aces, 'winner' AS type FROM details
  UNION ALL SELECT season, surface, loser_height, loser_aces, 'loser' FROM details),
hac AS (SELECT * FROM ha WHERE height IS NOT NULL AND aces IS NOT NULL),
fits AS (SELECT season, type, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN var_pop(height) > 0 THEN regr_slope(aces, height) END AS slope,
  CASE WHEN var_pop(height) > 0 THEN regr_intercept(aces, height) END AS intercept,
  min(height) AS lo, max(height) AS hi FROM hac GROUP BY season, type)
"""
HEIGHT_VS_ACES_FITS_SQL = _HA + "SELECT season, type, n, slope, intercept FROM fits"
HEIGHT_VS_ACES_LINES_SQL = _HA + """SELECT season, type, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 99 AS x, intercept + slope * (lo + i * (hi - lo) / 99) AS y
FROM fits, range(100) t(i) WHERE slope IS NOT NULL"""
HEIGHT_VS_ACES_SCATTER_SQL = _HA + "SELECT season, type, height, aces, CAST(count(*) AS BIGINT) AS count FROM hac GROUP BY ALL"
HEIGHT_VS_ACES_BY_SURFACE_SQL = _HA + """SELECT surface, type, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN var_pop(height) > 0 THEN regr_slope(aces, height) END AS slope,
  CASE WHEN var_pop(height) > 0 THEN regr_intercept(aces, height) END AS intercept FROM hac WHERE surface IS NOT NULL GROUP BY surface, type"""

_FS = _AN.rstrip("\n") + """, fs0 AS (
  SELECT winner_first_serve_in AS fi, winner_first_serve_won AS fw FROM details
  UNION ALL SELECT loser_first_serve_in, loser_first_serve_won FROM details),
fs AS (SELECT * FROM fs0 WHERE fi IS NOT NULL AND fw IS NOT NULL),
fit AS (SELECT CAST(count(*) AS BIGINT) AS n,
  CASE WHEN var_pop(fi) > 0 THEN regr_slope(fw, fi) END AS slope,
  CASE WHEN var_pop(fi) > 0 THEN regr_intercept(fw, fi) END AS intercept,
  CASE WHEN regr_sxx(fw, fi) > 0 AND regr_syy(fw, fi) > 0 THEN regr_sxy(fw, fi) / sqrt(regr_sxx(fw, fi) * regr_syy(fw, fi)) END AS r,
  min(fi) - 0.05 * (max(fi) - min(fi)) AS lo, max(fi) + 0.05 * (max(fi) - min(fi)) AS hi FROM fs),
vals AS (SELECT 'first_serve_in' AS variable, CAST(fi AS DOUBLE) AS v FROM fs UNION ALL SELECT 'first_serve_won', CAST(fw AS DOUBLE) FROM fs),
vstats AS (SELECT variable, count(*) AS n, min(v) AS mn, max(v) AS mx, stddev_samp(v) AS s,
  quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM vals GROUP BY variable),
bins AS (SELECT *, mx - mn AS rr,
  least((mx - mn) / (log2(n) + 1), greatest(2 * iqr * pow(n, -1.0 / 3), (mx - mn) / (2 * sqrt(n)))) AS h FROM vstats),
binsk AS (SELECT *, CASE WHEN rr = 0 OR h = 0 THEN 1 ELSE CAST(ceil(rr / h) AS INTEGER) END AS k FROM bins)
"""
FIRST_SERVE_FIT_SQL = _FS + "SELECT n, slope, intercept, r FROM fit"
FIRST_SERVE_LINE_SQL = _FS + "SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 99 AS x, intercept + slope * (lo + i * (hi - lo) / 99) AS y FROM fit, range(100) t(i) WHERE slope IS NOT NULL"
FIRST_SERVE_SCATTER_SQL = _FS + "SELECT fi AS first_serve_in, fw AS first_serve_won, CAST(count(*) AS BIGINT) AS count FROM fs GROUP BY ALL"
FIRST_SERVE_HISTOGRAMS_SQL = _FS + """, placed AS (
  SELECT b.variable, least(greatest(CASE WHEN rr > 0 THEN CAST(floor((v - mn) * k / rr) AS INTEGER) ELSE 0 END, 0), k - 1) AS bin
  FROM vals JOIN binsk b USING (variable)),
counts AS (SELECT variable, bin, count(*) AS c FROM placed GROUP BY ALL)
SELECT b.variable, CAST(i AS INTEGER) AS bin, mn + i * rr / k AS lower, mn + (i + 1) * rr / k AS upper, CAST(coalesce(c, 0) AS BIGINT) AS count
FROM binsk b, range(k) t(i) LEFT JOIN counts ON counts.variable = b.variable AND counts.bin = i"""
FIRST_SERVE_KDE_SQL = _FS + """, vc AS (SELECT variable, v, count(*) AS c FROM vals GROUP BY ALL),
kb AS (SELECT *, s * pow(n, -0.2) AS bw, rr / k AS w FROM binsk WHERE s > 0)
SELECT kb.variable, CAST(i AS INTEGER) AS point, mn + i * rr / 199 AS x,
  sum(c * exp(-0.5 * pow((mn + i * rr / 199 - v) / bw, 2))) / (n * bw * sqrt(2 * pi())) AS density,
  sum(c * exp(-0.5 * pow((mn + i * rr / 199 - v) / bw, 2))) / (n * bw * sqrt(2 * pi())) * n * w AS scaled
FROM kb, range(200) t(i), vc WHERE vc.variable = kb.variable GROUP BY kb.variable, i, mn, rr, n, bw, w"""

# -- delivered files --------------------------------------------------------------------

_DELIVERED = """SELECT r.*, f.delivery_id FROM match_rows r JOIN season_files f ON f.file_name = r.file_name AND f.batch = 'initial'
UNION ALL SELECT r.*, f.delivery_id FROM resent_rows r JOIN season_files f ON f.file_name = r.file_name AND f.batch = 'resent'"""

FILE_LOAD_REPORT_SQL = _with(feed_ctes("", _DELIVERED, ["delivery_id"]), batch_ctes("", ["season", "delivery_id"])) + """,
dist AS (SELECT delivery_id, count(*) AS d FROM (SELECT DISTINCT * FROM typed) GROUP BY delivery_id)
SELECT f.delivery_id, f.file_name, f.season, f.batch, CAST(coalesce(r.raw_rows, 0) AS BIGINT) AS raw_rows,
  CAST(coalesce(dist.d, 0) AS BIGINT) AS distinct_rows, CAST(coalesce(r.bad_rows, 0) AS BIGINT) AS bad_rows,
  CAST(coalesce(r.violations, 0) AS BIGINT) AS violations, coalesce(r.bad_rows, 0) = 0 AND coalesce(r.violations, 0) = 0 AS accepted
FROM season_files f LEFT JOIN report r USING (delivery_id) LEFT JOIN dist USING (delivery_id)"""

CURRENT_DELIVERY_PER_SEASON_SQL = """WITH counts AS (
  SELECT f.delivery_id, CAST(count(r.file_name) AS BIGINT) AS rows FROM season_files f LEFT JOIN match_rows r ON r.file_name = f.file_name
    WHERE f.batch = 'initial' GROUP BY f.delivery_id
  UNION ALL SELECT f.delivery_id, CAST(count(r.file_name) AS BIGINT) FROM season_files f LEFT JOIN resent_rows r ON r.file_name = f.file_name
    WHERE f.batch = 'resent' GROUP BY f.delivery_id),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY delivered_at DESC, delivery_id DESC) AS rn FROM season_files) WHERE rn = 1)
SELECT season, delivery_id, file_name, delivered_at, batch, rows, rows = 0 AS header_only FROM latest JOIN counts USING (delivery_id)"""

# -- warehouse upkeep ----------------------------------------------------------------------

_SEASON_OF_FILE = "CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER)"
_MATCH_COLS = ", ".join(f"{_fit(c, 'matches')} AS {_q(c)}" for c in TABLES["matches"].batch_columns)
_PLAYER_COLS = ", ".join(f"{_fit(c, 'players')} AS {_q(c)}" for c in TABLES["players"].batch_columns)
_MATCH_KEY_ORDER = "ORDER BY season, tourney_id, match_num"


def _resent_source(seasons: Sequence[int] | None = None) -> str:
    where = f" AND f.season IN ({', '.join(str(s) for s in seasons)})" if seasons else ""
    return f"SELECT r.*, f.delivery_id FROM resent_rows r JOIN season_files f ON f.file_name = r.file_name AND f.batch = 'resent'{where}"


RELOAD_RESENT_SEASONS_SQL = _with(
    _LOAD, feed_ctes("r", _resent_source(), ["delivery_id"]), batch_ctes("r", ["season", "delivery_id"])
) + f""", rdel AS (SELECT delivery_id, season, delivered_at FROM season_files WHERE batch = 'resent'
    AND delivery_id NOT IN (SELECT delivery_id FROM rreport WHERE bad_rows > 0 OR violations > 0)),
rwin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY delivered_at DESC, delivery_id DESC) AS rn FROM rdel) WHERE rn = 1),
newm AS (SELECT {_MATCH_COLS} FROM rmb WHERE delivery_id IN (SELECT delivery_id FROM rwin)),
top AS (SELECT coalesce(max(match_id), 0) AS m FROM matches)
SELECT * FROM matches WHERE season NOT IN (SELECT season FROM rwin)
UNION ALL SELECT CAST(top.m + row_number() OVER ({_MATCH_KEY_ORDER}) AS BIGINT), newm.* FROM newm, top"""

REPLACE_PARTITION_SQL = _with(
    _LOAD, feed_ctes("r", _resent_source([2004, 2016, 2022]), ["delivery_id"]), batch_ctes("r", ["season"])
) + f""", target AS (SELECT unnest([2004, 2016, 2022]) AS season EXCEPT SELECT season FROM rviol WHERE table_name = 'matches'),
newm AS (SELECT {_MATCH_COLS} FROM rmb WHERE season IN (SELECT season FROM target)),
top AS (SELECT coalesce(max(match_id), 0) AS m FROM matches)
SELECT * FROM matches WHERE season NOT IN (SELECT season FROM target)
UNION ALL SELECT CAST(top.m + row_number() OVER ({_MATCH_KEY_ORDER}) AS BIGINT), newm.* FROM newm, top"""

_PLAYERS_UPSERT = """, fine AS (SELECT count(*) = 0 AS ok FROM (
    SELECT 'not_null' FROM rpb WHERE player_id IS NULL OR name IS NULL OR ioc IS NULL
    UNION ALL SELECT 'domain' FROM rpb WHERE hand IS NOT NULL AND hand NOT IN ('R', 'L', 'A', 'U')
    UNION ALL SELECT 'length' FROM rpb WHERE length(rtrim(player_id)) > 15 OR length(rtrim(name)) > 255
        OR length(rtrim(hand)) > 5 OR length(rtrim(ioc)) > 5
    UNION ALL SELECT 'unique' FROM (SELECT player_id FROM rpb WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1)))"""

REPLACE_BY_KEY_SQL = _with(_LOAD, feed_ctes("r", _resent_source([2016]), ["delivery_id"]), batch_ctes("r", ["season"])) + _PLAYERS_UPSERT + f"""
SELECT * FROM players WHERE NOT (SELECT ok FROM fine) OR player_id NOT IN (SELECT player_id FROM rpb)
UNION ALL SELECT {_PLAYER_COLS} FROM rpb WHERE (SELECT ok FROM fine)"""

RELOAD_PLAYERS_CASCADE_SQL = _with(_LOAD, feed_ctes("r", _resent_source([2022]), ["delivery_id"]), batch_ctes("r", ["season"])) + _PLAYERS_UPSERT + """
SELECT * FROM matches WHERE NOT (SELECT ok FROM fine)
  OR (winner_id NOT IN (SELECT player_id FROM rpb) AND loser_id NOT IN (SELECT player_id FROM rpb))"""

TABLE_APPEND_SQL = _with(season_tables_ctes("", f"SELECT * FROM match_rows WHERE {_SEASON_OF_FILE} BETWEEN 1991 AND 2022"),
    feed_ctes("n", f"SELECT * FROM match_rows WHERE {_SEASON_OF_FILE} = 2023"), batch_ctes("n", ["season"])) + """,
top AS (SELECT coalesce(max(ranking_id), 0) AS m FROM rankings)
SELECT * FROM rankings
UNION ALL SELECT CAST(top.m + row_number() OVER (ORDER BY season, tourney_id, player_id) AS BIGINT), season, tourney_id, player_id, rank, points
FROM nrb, top WHERE season IN (SELECT season FROM naccepted)"""

STREAM_SEASON_FILES_SQL = _with(feed_ctes("", _DELIVERED, ["delivery_id"]), batch_ctes("", ["season", "delivery_id"])) + f"""
SELECT {_PLAYER_COLS} FROM (
  SELECT p.*, row_number() OVER (PARTITION BY player_id ORDER BY f.delivered_at DESC, f.delivery_id DESC) AS rn
  FROM pb p JOIN season_files f USING (delivery_id)
  WHERE delivery_id IN (SELECT delivery_id FROM report WHERE bad_rows = 0 AND violations = 0)) WHERE rn = 1"""

WAREHOUSE_CREATE_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, {i} AS position, '{c.name}' AS column_name, '{c.type}' AS data_type, {str(not c.required).upper()} AS nullable"
    for spec in TABLES.values()
    for i, c in enumerate(spec.columns, start=1)
)

WAREHOUSE_DROP_SQL = "SELECT CAST(NULL AS VARCHAR) AS table_name WHERE false"

_SERVE = ["aces", "double_faults", "serve_points", "first_serve_in", "first_serve_won"]
_RAW_STAT = {stored: raw for raw, stored in STAT_NAMES}
PLAYER_SEASON_SERVE_SQL = _with(_LOAD) + ", kept AS (SELECT DISTINCT * FROM typed WHERE season IN (SELECT season FROM accepted)), roles AS (" + " UNION ALL ".join(
    f"SELECT season, {prefix}id AS player_id, " + ", ".join(f"{_q(sp + _RAW_STAT[s])} AS {s}" for s in _SERVE) + " FROM kept"
    for _, prefix, sp in ROLES
) + ")\nSELECT season, player_id, CAST(count(*) AS BIGINT) AS matches, " + ", ".join(
    f"CAST(sum(round_even({s}, 0)) AS BIGINT) AS {s}" for s in _SERVE
) + " FROM roles GROUP BY season, player_id"

_COUNTED = """counted AS (SELECT * FROM matches
    QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num ORDER BY season DESC) = 1)"""

_ROLE_RULES = {
    "negative": "least({r}_aces, {r}_double_faults, {r}_serve_points, {r}_first_serve_in, {r}_first_serve_won, "
    "{r}_second_serve_won, {r}_service_games, {r}_break_points_saved, {r}_break_points_faced) < 0",
    "first_in": "{r}_first_serve_in > {r}_serve_points",
    "first_won": "{r}_first_serve_won > {r}_first_serve_in",
    "second_serves": "{r}_second_serve_won + {r}_double_faults > {r}_serve_points - {r}_first_serve_in",
    "aces": "{r}_aces > {r}_first_serve_won + {r}_second_serve_won",
    "break_points": "{r}_break_points_saved > {r}_break_points_faced",
}
IMPLAUSIBLE_MATCHES_SQL = _with(_LOAD) + f""", parts AS (
  SELECT season, tourney_id, match_num, best_of, unnest(regexp_extract_all(score, '\\S+')) AS part FROM matches),
won AS (SELECT season, tourney_id, match_num, best_of, bool_and(regexp_full_match(part, '{SET_PATTERN}')) AS complete,
    count(*) FILTER (WHERE TRY_CAST(regexp_extract(part, '(\\d+)-', 1) AS DOUBLE) > TRY_CAST(regexp_extract(part, '-(\\d+)', 1) AS DOUBLE)) AS sets
  FROM parts GROUP BY ALL)
SELECT season, tourney_id, match_num, 'match' AS role, 'sets' AS rule FROM won WHERE complete AND 2 * sets <> best_of + 1
UNION ALL SELECT season, tourney_id, match_num, 'match', 'same_player' FROM matches WHERE winner_id = loser_id
""" + "\n".join(
    f"UNION ALL SELECT season, tourney_id, match_num, '{role}', '{rule}' FROM matches WHERE {broken.format(r=role)}"
    for role, _, _ in ROLES
    for rule, broken in _ROLE_RULES.items()
)

WINNING_STREAKS_SQL = _with(_LOAD, _COUNTED) + """, sides AS (
  SELECT unnest([winner_id, loser_id]) AS player_id, unnest([true, false]) AS won, tourney_id, match_num, tourney_date
  FROM counted JOIN tournaments USING (tourney_id) WHERE winner_id <> loser_id AND tourney_date IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY tourney_date, match_num, tourney_id) AS n FROM sides),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY player_id, won ORDER BY n) AS run FROM numbered),
streaks AS (SELECT player_id, count(*) AS streak, min(n) AS since, arg_min(tourney_id, n) AS first_id, arg_min(tourney_date, n) AS first_date,
    arg_max(tourney_id, n) AS last_id, arg_max(tourney_date, n) AS last_date
  FROM runs WHERE won GROUP BY player_id, run QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY streak DESC, since) = 1)
SELECT p.player_id, p.name, coalesce(streak, 0), first_id, first_date, last_id, last_date
FROM players p LEFT JOIN streaks USING (player_id) WHERE p.player_id IN (SELECT player_id FROM sides)"""

PRESSURE_RECORDS_SQL = _with(_LOAD, _COUNTED) + f""", played AS (SELECT * FROM counted WHERE winner_id <> loser_id),
parts AS (SELECT tourney_id, match_num, winner_id, loser_id, best_of, unnest(regexp_extract_all(score, '\\S+')) AS part,
    generate_subscripts(regexp_extract_all(score, '\\S+'), 1) AS place FROM played),
sets AS (SELECT *, bool_and(regexp_full_match(part, '{SET_PATTERN}')) OVER (PARTITION BY tourney_id, match_num) AND place = best_of AS deciding,
    part IN ('7-6', '6-7') OR part LIKE '%(%' OR part LIKE '[%' AS tiebreak,
    TRY_CAST(regexp_extract(part, '(\\d+)-', 1) AS DOUBLE) AS w, TRY_CAST(regexp_extract(part, '-(\\d+)', 1) AS DOUBLE) AS l FROM parts),
decided AS (SELECT * FROM sets WHERE regexp_full_match(part, '{SET_PATTERN}') AND w <> l),
tight AS (SELECT player_id, count(*) FILTER (WHERE tiebreak) AS tiebreaks, count(*) FILTER (WHERE tiebreak AND won) AS tiebreaks_won,
    count(*) FILTER (WHERE deciding) AS deciders, count(*) FILTER (WHERE deciding AND won) AS deciders_won
  FROM (SELECT winner_id AS player_id, w > l AS won, tiebreak, deciding FROM decided
        UNION ALL SELECT loser_id, l > w, tiebreak, deciding FROM decided) GROUP BY player_id),
served AS (
  SELECT winner_id AS server, loser_id AS receiver, winner_break_points_faced AS faced, winner_break_points_saved AS saved FROM played
  UNION ALL SELECT loser_id, winner_id, loser_break_points_faced, loser_break_points_saved FROM played),
known AS (SELECT * FROM served WHERE faced IS NOT NULL AND saved IS NOT NULL),
own AS (SELECT server AS player_id, sum(faced) AS faced, sum(saved) AS saved FROM known GROUP BY server),
other AS (SELECT receiver AS player_id, sum(faced) AS chances, sum(faced - saved) AS converted FROM known GROUP BY receiver)
SELECT p.player_id, p.name, """ + ", ".join(
    f"CAST(coalesce({c}, 0) AS BIGINT)" for c in ("faced", "saved", "chances", "converted", "tiebreaks", "tiebreaks_won", "deciders", "deciders_won")
) + " FROM players p LEFT JOIN own USING (player_id) LEFT JOIN other USING (player_id) LEFT JOIN tight USING (player_id)"

AGE_CURVE_SQL = _with(_LOAD) + """, latest AS (SELECT * FROM typed WHERE season IN (SELECT season FROM accepted)
  QUALIFY season = max(season) OVER (PARTITION BY tourney_id, match_num)),
sides AS (
  SELECT tourney_id, match_num, winner_id AS player_id, 1 AS won, min(winner_age) AS age FROM latest WHERE winner_id <> loser_id GROUP BY ALL
  UNION ALL SELECT tourney_id, match_num, loser_id, 0, min(loser_age) FROM latest WHERE winner_id <> loser_id GROUP BY ALL),
ages AS (SELECT player_id, CAST(floor(age) AS BIGINT) AS age, count(*) AS n, sum(won) AS won FROM sides WHERE age IS NOT NULL GROUP BY ALL)
SELECT a.age, count(*), CAST(sum(a.n) AS BIGINT), sum(a.won) / sum(a.n), count(b.player_id), avg(b.won / b.n - a.won / a.n)
FROM ages a LEFT JOIN ages b ON b.player_id = a.player_id AND b.age = a.age + 1 GROUP BY a.age"""

DUCKDB_SQL = {
    "implausible_matches": IMPLAUSIBLE_MATCHES_SQL,
    "winning_streaks": WINNING_STREAKS_SQL,
    "pressure_records": PRESSURE_RECORDS_SQL,
    "age_curve": AGE_CURVE_SQL,
    "reload_resent_seasons": RELOAD_RESENT_SEASONS_SQL,
    "replace_partition": REPLACE_PARTITION_SQL,
    "replace_by_key": REPLACE_BY_KEY_SQL,
    "reload_players_cascade": RELOAD_PLAYERS_CASCADE_SQL,
    "table_append": TABLE_APPEND_SQL,
    "stream_season_files": STREAM_SEASON_FILES_SQL,
    "warehouse_create": WAREHOUSE_CREATE_SQL,
    "warehouse_drop": WAREHOUSE_DROP_SQL,
    "custom_table_job": PLAYER_SEASON_SERVE_SQL,
    "match_details": MATCH_DETAILS_SQL,
    "match_details_as_of_season": MATCH_DETAILS_AS_OF_SEASON_SQL,
    "typed_match_scan": TYPED_MATCH_SCAN_SQL,
    "season_range_scan": SEASON_RANGE_SCAN_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "missing_token_audit": MISSING_TOKEN_AUDIT_SQL,
    "role_long_appearances": ROLE_LONG_APPEARANCES_SQL,
    "validate_season_batches": VALIDATE_SEASON_BATCHES_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_domain_hand": CHECK_DOMAIN_HAND_SQL,
    "check_max_length": CHECK_MAX_LENGTH_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "season_birth_year_mode": SEASON_BIRTH_YEAR_MODE_SQL,
    "player_birth_year_mode": PLAYER_BIRTH_YEAR_MODE_SQL,
    "events_outside_season": EVENTS_OUTSIDE_SEASON_SQL,
    "load_seasons": LOAD_SEASONS_SQL,
    "restart_after_stop": LOAD_SEASONS_SQL,
    "build_tournaments": BUILD_TOURNAMENTS_SQL,
    "build_players": BUILD_PLAYERS_SQL,
    "build_matches": BUILD_MATCHES_SQL,
    "build_rankings": BUILD_RANKINGS_SQL,
    "player_season_rows": PLAYER_SEASON_ROWS_SQL,
    "player_versions": PLAYER_VERSIONS_SQL,
    "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
    "delete_cascade": DELETE_CASCADE_SQL,
    "profile_match_details": PROFILE_MATCH_DETAILS_SQL,
    "classify_detail_columns": CLASSIFY_DETAIL_COLUMNS_SQL,
    "describe_numeric_details": DESCRIBE_NUMERIC_DETAILS_SQL,
    "describe_numeric_by_season": DESCRIBE_NUMERIC_BY_SEASON_SQL,
    "describe_categorical_details": DESCRIBE_CATEGORICAL_DETAILS_SQL,
    "correlation_matrix_details": CORRELATION_MATRIX_DETAILS_SQL,
    "correlation_by_season": CORRELATION_BY_SEASON_SQL,
    "height_vs_aces_fits": HEIGHT_VS_ACES_FITS_SQL,
    "height_vs_aces_lines": HEIGHT_VS_ACES_LINES_SQL,
    "height_vs_aces_scatter": HEIGHT_VS_ACES_SCATTER_SQL,
    "height_vs_aces_by_surface": HEIGHT_VS_ACES_BY_SURFACE_SQL,
    "first_serve_fit": FIRST_SERVE_FIT_SQL,
    "first_serve_line": FIRST_SERVE_LINE_SQL,
    "first_serve_scatter": FIRST_SERVE_SCATTER_SQL,
    "first_serve_histograms": FIRST_SERVE_HISTOGRAMS_SQL,
    "first_serve_kde": FIRST_SERVE_KDE_SQL,
    "file_load_report": FILE_LOAD_REPORT_SQL,
    "stream_load_report": FILE_LOAD_REPORT_SQL,
    "current_delivery_per_season": CURRENT_DELIVERY_PER_SEASON_SQL,
}

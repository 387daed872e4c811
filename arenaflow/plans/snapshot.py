"""The normalised match snapshot: the published, match-grain view of the matches table.

One projection and one filter over ``matches``; no shuffle. The quality counters are a single
global aggregate over the same expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.functions import matches as M
from arenaflow.functions.text import blank_to_null, sql_strip
from arenaflow.sources.tables import read_table

SNAPSHOT_COLUMNS = [
    "match_id",
    "match_date",
    "team_a",
    "team_b",
    "winner",
    "source_url",
    "status",
    "score_a",
    "score_b",
    "event_name",
    "format",
    "raw_status",
]

QUALITY_COUNTERS = ["status_mapped", "status_heuristic", "date_status_anomaly", "dropped_no_teams", "rows_out"]


def snapshot(matches: DataFrame, source: str = config.DEFAULT_SOURCE, as_of=None) -> DataFrame:
    """Snapshot rows: matches with at least one non-blank team name, 12 columns in publishing order."""
    as_of = config.as_date(as_of)
    m = matches.select(
        "match_id", "date", "timestamp", "team1_id", "team2_id", "team1_name", "team2_name",
        "team1_score", "team2_score", "winner_id", "format", "event_name", "status", "source_url",
    )
    team_a, team_b = blank_to_null(F.col("team1_name")), blank_to_null(F.col("team2_name"))
    s1, s2 = F.col("team1_score"), F.col("team2_score")
    match_date, _, _ = M.resolve_match_date(F.col("date"), F.col("timestamp"), F.col("status"), s1, s2, as_of)
    return m.where(team_a.isNotNull() | team_b.isNotNull()).select(
        F.concat(F.lit(f"{source}:"), F.col("match_id").cast("string")).alias("match_id"),
        F.date_format(match_date, "yyyy-MM-dd").alias("match_date"),
        team_a.alias("team_a"),
        team_b.alias("team_b"),
        M.resolve_winner(team_a, team_b, F.col("winner_id"), F.col("team1_id"), F.col("team2_id"), s1, s2).alias("winner"),
        F.when(F.col("source_url") != "", F.col("source_url")).alias("source_url"),
        M.normalize_status(F.col("status"), s1, s2).alias("status"),
        s1.alias("score_a"),
        s2.alias("score_b"),
        F.col("event_name"),
        F.col("format"),
        F.col("status").alias("raw_status"),
    )


def snapshot_quality(matches: DataFrame, as_of=None) -> DataFrame:
    """The five counters of one snapshot build, as one row (a single global aggregate)."""
    as_of = config.as_date(as_of)
    team_a, team_b = blank_to_null(F.col("team1_name")), blank_to_null(F.col("team2_name"))
    s1, s2 = F.col("team1_score"), F.col("team2_score")
    kept = team_a.isNotNull() | team_b.isNotNull()
    _, _, anomaly = M.resolve_match_date(F.col("date"), F.col("timestamp"), F.col("status"), s1, s2, as_of)
    mapped = M.status_mapped(F.col("status")) == 1
    return matches.agg(
        F.count_if(kept & mapped).alias("status_mapped"),
        F.count_if(kept & ~mapped).alias("status_heuristic"),
        F.count_if(kept & (anomaly == 1)).alias("date_status_anomaly"),
        F.count_if(~kept).alias("dropped_no_teams"),
        F.count_if(kept).alias("rows_out"),
    )


def status_report(matches: DataFrame) -> DataFrame:
    """Per match: the raw status, its normalised form and whether it was a known spelling."""
    s1, s2 = F.col("team1_score"), F.col("team2_score")
    return matches.select(
        "match_id",
        F.col("status").alias("raw_status"),
        M.normalize_status(F.col("status"), s1, s2).alias("status"),
        M.status_mapped(F.col("status")).alias("mapped"),
    )


def match_date_report(matches: DataFrame, as_of=None) -> DataFrame:
    """Per match: the resolved date, where it came from (text / epoch) and the anomaly flag."""
    as_of = config.as_date(as_of)
    d, source, anomaly = M.resolve_match_date(
        F.col("date"), F.col("timestamp"), F.col("status"), F.col("team1_score"), F.col("team2_score"), as_of
    )
    return matches.select("match_id", d.alias("match_date"), source.alias("source"), anomaly.alias("anomaly"))


def winner_report(matches: DataFrame) -> DataFrame:
    """Per match: cleaned team names and the winner name."""
    team_a, team_b = blank_to_null(F.col("team1_name")), blank_to_null(F.col("team2_name"))
    return matches.select(
        "match_id",
        team_a.alias("team_a"),
        team_b.alias("team_b"),
        M.resolve_winner(
            team_a, team_b, F.col("winner_id"), F.col("team1_id"), F.col("team2_id"),
            F.col("team1_score"), F.col("team2_score"),
        ).alias("winner"),
    )


# Entry points over a warehouse folder ---------------------------------------------------------


def match_snapshot_job(spark: SparkSession, root: str, source: str = config.DEFAULT_SOURCE, as_of=None) -> DataFrame:
    return snapshot(read_table(spark, root, "matches"), source, as_of)


def snapshot_quality_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return snapshot_quality(read_table(spark, root, "matches"), as_of)


def normalize_status_job(spark: SparkSession, root: str) -> DataFrame:
    return status_report(read_table(spark, root, "matches"))


def resolve_match_date_job(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return match_date_report(read_table(spark, root, "matches"), as_of)


def resolve_winner_job(spark: SparkSession, root: str) -> DataFrame:
    return winner_report(read_table(spark, root, "matches"))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the snapshot
# jobs return, with the default parameters (source 'arena', as_of 2026-07-13). Tests compare the
# jobs with these.

_STATUS_KEY_SQL = "lower(" + sql_strip("coalesce(status, '')") + ")"
_SPELLINGS_SQL = "'completed','complete','finished','live','ongoing','upcoming','scheduled','notstarted','canceled','cancelled','postponed'"

NORMALIZE_STATUS_SQL = f"""
WITH k AS (SELECT *, {_STATUS_KEY_SQL} AS skey FROM matches)
SELECT match_id, status AS raw_status,
  CASE WHEN skey IN ('completed','complete','finished') THEN 'completed'
       WHEN skey IN ('live','ongoing') THEN 'live'
       WHEN skey IN ('upcoming','scheduled','notstarted') THEN 'scheduled'
       WHEN skey IN ('canceled','cancelled') THEN 'canceled'
       WHEN skey = 'postponed' THEN 'postponed'
       WHEN team1_score IS NOT NULL OR team2_score IS NOT NULL THEN 'completed'
       ELSE 'scheduled' END AS status,
  CASE WHEN skey IN ({_SPELLINGS_SQL}) THEN 1 ELSE 0 END AS mapped
FROM k
"""

_TEAMS_SQL = f"""
SELECT *,
  NULLIF({sql_strip('team1_name')}, '') AS team_a,
  NULLIF({sql_strip('team2_name')}, '') AS team_b
FROM matches
"""

_WINNER_SQL = """
COALESCE(
  CASE WHEN winner_id IS NOT NULL AND team1_id IS NOT NULL AND winner_id = team1_id THEN team_a
       WHEN winner_id IS NOT NULL AND team2_id IS NOT NULL AND winner_id = team2_id THEN team_b END,
  CASE WHEN team1_score IS NOT NULL AND team2_score IS NOT NULL AND team_a IS NOT NULL AND team_b IS NOT NULL THEN
    CASE WHEN team1_score > team2_score THEN team_a WHEN team2_score > team1_score THEN team_b END END)
"""

RESOLVE_WINNER_SQL = f"""
WITH t AS ({_TEAMS_SQL})
SELECT match_id, team_a, team_b, {_WINNER_SQL} AS winner FROM t
"""

_ISO_T = "[0-9]{2}(?::?[0-9]{2}(?::?[0-9]{2}(?:[.,][0-9]+)?)?)?"
_ISO_Z = "(?:Z|[+-][0-9]{2}(?::?[0-9]{2}(?::?[0-9]{2}(?:[.,][0-9]+)?)?)?)?"
_ISO_EXT = "^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:.(" + _ISO_T + ")" + _ISO_Z + ")?$"
_ISO_BAS = "^([0-9]{4})([0-9]{2})([0-9]{2})(?:.(" + _ISO_T + ")" + _ISO_Z + ")?$"


def _iso_sql(p: str) -> str:
    tm = f"regexp_extract(t, '{p}', 4)"
    ok = (
        f"({tm} = '' OR (TRY_CAST(substr({tm}, 1, 2) AS INT) < 24"
        f" AND coalesce(TRY_CAST(regexp_extract({tm}, '^[0-9]{{2}}:?([0-9]{{2}})', 1) AS INT) < 60, true)"
        f" AND coalesce(TRY_CAST(regexp_extract({tm}, '^[0-9]{{2}}:?[0-9]{{2}}:?([0-9]{{2}})', 1) AS INT) < 60, true)))"
    )
    ymd = f"regexp_extract(t, '{p}', 1) || '-' || regexp_extract(t, '{p}', 2) || '-' || regexp_extract(t, '{p}', 3)"
    return f"CASE WHEN regexp_matches(t, '{p}') AND {ok} THEN try_strptime({ymd}, '%Y-%m-%d')::DATE END"


MATCH_DATES_SQL = f"""
WITH s AS (SELECT *, {sql_strip('date')} AS t FROM matches),
p AS (SELECT *, substr(t, 1, 19) AS t19 FROM s),
d AS (SELECT *,
  COALESCE(
    CASE WHEN regexp_full_match(t19, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(t19, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_full_match(t19, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
         THEN try_strptime(t19, '%Y-%m-%d %H:%M:%S')::DATE END,
    CASE WHEN regexp_full_match(t19, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(t19, '%d/%m/%Y')::DATE END,
    {_iso_sql(_ISO_EXT)},
    {_iso_sql(_ISO_BAS)}
  ) AS text_date,
  CASE WHEN timestamp IS NULL THEN NULL
       WHEN timestamp > 1000000000000 THEN timestamp // 1000
       ELSE timestamp END AS secs
  FROM p),
e AS (SELECT *,
  CASE WHEN secs IS NOT NULL AND secs BETWEEN -62135596800 AND 253402300799
       THEN DATE '1970-01-01' + CAST((secs - ((secs % 86400) + 86400) % 86400) // 86400 AS INTEGER) END AS epoch_date
  FROM d),
r AS (SELECT *,
  CASE WHEN text_date IS NOT NULL THEN CASE WHEN year(text_date) BETWEEN 2000 AND 2027 THEN text_date END
       WHEN year(epoch_date) BETWEEN 2015 AND 2027 THEN epoch_date END AS match_date,
  CASE WHEN text_date IS NOT NULL THEN CASE WHEN year(text_date) BETWEEN 2000 AND 2027 THEN 'text' END
       WHEN year(epoch_date) BETWEEN 2015 AND 2027 THEN 'epoch' END AS source,
  {_STATUS_KEY_SQL} AS skey
  FROM e),
n AS (SELECT *,
  CASE WHEN skey IN ('completed','complete','finished') THEN 'completed'
       WHEN skey IN ('live','ongoing') THEN 'live'
       WHEN skey IN ('upcoming','scheduled','notstarted') THEN 'scheduled'
       WHEN skey IN ('canceled','cancelled') THEN 'canceled'
       WHEN skey = 'postponed' THEN 'postponed'
       WHEN team1_score IS NOT NULL OR team2_score IS NOT NULL THEN 'completed'
       ELSE 'scheduled' END AS norm_status,
  NULLIF({sql_strip('team1_name')}, '') AS team_a,
  NULLIF({sql_strip('team2_name')}, '') AS team_b
  FROM r)
SELECT *, CASE WHEN source = 'text' AND norm_status = 'scheduled' AND team1_score IS NULL AND team2_score IS NULL
               THEN 1 ELSE 0 END AS anomaly
FROM n
"""

RESOLVE_MATCH_DATE_SQL = f"""
SELECT match_id, match_date, source, anomaly FROM ({MATCH_DATES_SQL})
"""

MATCH_SNAPSHOT_SQL = f"""
SELECT 'arena:' || CAST(match_id AS VARCHAR) AS match_id,
  strftime(match_date, '%Y-%m-%d') AS match_date, team_a, team_b, {_WINNER_SQL} AS winner,
  NULLIF(source_url, '') AS source_url, norm_status AS status, team1_score AS score_a, team2_score AS score_b,
  event_name, format, status AS raw_status
FROM ({MATCH_DATES_SQL})
WHERE team_a IS NOT NULL OR team_b IS NOT NULL
"""

SNAPSHOT_QUALITY_SQL = f"""
SELECT
  count(*) FILTER (WHERE (team_a IS NOT NULL OR team_b IS NOT NULL) AND skey IN ({_SPELLINGS_SQL})) AS status_mapped,
  count(*) FILTER (WHERE (team_a IS NOT NULL OR team_b IS NOT NULL) AND skey NOT IN ({_SPELLINGS_SQL})) AS status_heuristic,
  count(*) FILTER (WHERE (team_a IS NOT NULL OR team_b IS NOT NULL) AND anomaly = 1) AS date_status_anomaly,
  count(*) FILTER (WHERE team_a IS NULL AND team_b IS NULL) AS dropped_no_teams,
  count(*) FILTER (WHERE team_a IS NOT NULL OR team_b IS NOT NULL) AS rows_out
FROM ({MATCH_DATES_SQL})
"""

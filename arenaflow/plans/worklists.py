"""Work-list jobs over run-state files and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.operators import worklist as W
from arenaflow.operators.choose import desc_time, pick
from arenaflow.operators.extract import Field, RecordSpec
from arenaflow.operators.pages import extract_captures, read_pages, route
from arenaflow.sources.tables import read_table


def _checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "checkpoints")


def worklist_import_job(spark: SparkSession, root: str) -> DataFrame:
    return W.worklist_import(_checkpoints(spark, root))


def pending_work_job(spark: SparkSession, root: str) -> DataFrame:
    return W.pending_work(_checkpoints(spark, root), read_table(spark, root, "map_results"))


def lookup_urls_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    return W.lookup_urls(read_table(spark, root, "matches"), base)


def ordered_worklist_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    return W.ordered_worklist(_checkpoints(spark, root), base)


def side_fanout_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    return W.side_fanout(W.worklist_records(_checkpoints(spark, root), base))


def entity_universe_job(spark: SparkSession, root: str) -> DataFrame:
    return W.entity_universe(_checkpoints(spark, root), read_table(spark, root, "matches"))


def first_nonempty_source_job(spark: SparkSession, root: str) -> DataFrame:
    return W.first_nonempty_source(
        _checkpoints(spark, root), read_table(spark, root, "teams"), read_table(spark, root, "matches")
    )


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return W.run_summary(_checkpoints(spark, root))


def calendar_backfill_job(spark: SparkSession, root: str, as_of=None, base: str = config.DEFAULT_SITE) -> DataFrame:
    return W.calendar_backfill(_checkpoints(spark, root), as_of, base)


# One row per results page: the number of result cards on it.
RESULT_CARD_COUNT = RecordSpec(rows=None, fields={"cards": Field("div.result-con", count=True)})


def results_listing_state(pages: DataFrame) -> DataFrame:
    """Per results offset: ``rows`` or ``empty`` from its latest usable capture, else ``failed``."""
    routed = route(pages).where((F.col("kind") == "results") & F.col("item_key").isNotNull())
    offsets = routed.select(F.col("item_key").try_cast("bigint").alias("offset")).where(
        F.col("offset").isNotNull() & (F.pmod(F.col("offset"), F.lit(W.RESULTS_PAGE_STEP)) == 0)
    ).distinct()
    counted = extract_captures(pages, ["results"], RESULT_CARD_COUNT, latest=True).select(
        F.col("item_key").try_cast("bigint").alias("offset"), "fetched_at", "url", "cards"
    )
    latest = pick(counted, ["offset"], [desc_time(F.col("fetched_at")), F.col("url")])
    state = latest.select("offset", F.when(F.col("cards") > 0, "rows").otherwise("empty").alias("state"))
    return offsets.join(state, "offset", "left").select(
        "offset", F.coalesce(F.col("state"), F.lit("failed")).alias("state")
    )


def listing_cutoff_job(spark: SparkSession, root: str) -> DataFrame:
    return W.listing_cutoff(results_listing_state(read_pages(spark, root)))


# Reference SQL (DuckDB dialect, tables as views under their own names) for the jobs above, with the
# default site and as_of 2026-07-13.

_FILE = "regexp_extract(path, '([^/]*)$', 1)"


def _files(name: str, kind: str) -> str:
    return f"SELECT path, body FROM checkpoints WHERE {_FILE} = '{name}' AND json_valid(body) AND json_type(body) = '{kind}'"


_DONE = f"""
SELECT DISTINCT s.key AS stage, e.value ->> '$' AS item_key
FROM ({_files('state.json', 'OBJECT')}) c, json_each(c.body) s, json_each(s.value) e
WHERE json_type(s.value) = 'ARRAY' AND e.value ->> '$' IS NOT NULL
"""

WORKLIST_IMPORT_SQL = _DONE

PENDING_WORK_SQL = f"""
WITH cand AS (
  SELECT DISTINCT TRY_CAST(e.value ->> '$' AS BIGINT) AS match_id
  FROM (SELECT body FROM checkpoints WHERE ends_with(path, 'all_match_ids.json') AND json_valid(body)
        AND json_type(body) = 'ARRAY') c, json_each(c.body) e),
done AS (SELECT item_key FROM ({_DONE}) WHERE stage = 'matches')
SELECT match_id FROM cand
WHERE match_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM done WHERE done.item_key = CAST(cand.match_id AS VARCHAR))
  AND NOT EXISTS (SELECT 1 FROM map_results r WHERE r.match_id = cand.match_id)
"""

LOOKUP_URLS_SQL = """
SELECT match_id,
  CASE WHEN source_url IS NOT NULL AND source_url <> '' THEN source_url
       ELSE 'https://arena-stats.example/matches/' || CAST(match_id AS VARCHAR) || '/match' END AS url,
  CASE WHEN source_url IS NOT NULL AND source_url <> '' THEN 0 ELSE 1 END AS templated
FROM matches
"""

_LISTED = f"""
SELECT TRY_CAST(e.key AS BIGINT) AS team_id, e.value ->> '$' AS slug, c.path
FROM ({_files('all_team_ids.json', 'OBJECT')}) c, json_each(c.body) e
"""
_SEEN = """
SELECT team1_id AS team_id FROM matches WHERE team1_id IS NOT NULL
UNION SELECT team2_id FROM matches WHERE team2_id IS NOT NULL
"""

ENTITY_UNIVERSE_SQL = f"""
WITH l AS (
  SELECT team_id, slug FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY path) AS rn FROM ({_LISTED}) WHERE team_id IS NOT NULL)
  WHERE rn = 1),
ids AS (SELECT team_id FROM l UNION SELECT team_id FROM ({_SEEN}))
SELECT ids.team_id, COALESCE(l.slug, 'team-' || CAST(ids.team_id AS VARCHAR)) AS slug,
  CASE WHEN l.team_id IS NOT NULL THEN 1 ELSE 0 END AS listed
FROM ids LEFT JOIN l ON l.team_id = ids.team_id
"""

FIRST_NONEMPTY_SOURCE_SQL = f"""
WITH s1 AS (SELECT DISTINCT team_id FROM ({_LISTED}) WHERE team_id IS NOT NULL),
s2 AS (SELECT DISTINCT team_id FROM teams WHERE team_id IS NOT NULL),
s3 AS (SELECT DISTINCT team_id FROM ({_SEEN})),
pick AS (SELECT CASE WHEN (SELECT count(*) FROM s1) > 0 THEN 1 WHEN (SELECT count(*) FROM s2) > 0 THEN 2
                     WHEN (SELECT count(*) FROM s3) > 0 THEN 3 END AS src)
SELECT team_id, 1 AS source FROM s1 WHERE (SELECT src FROM pick) = 1
UNION ALL SELECT team_id, 2 FROM s2 WHERE (SELECT src FROM pick) = 2
UNION ALL SELECT team_id, 3 FROM s3 WHERE (SELECT src FROM pick) = 3
"""

RUN_SUMMARY_SQL = f"""
WITH stages AS (
  SELECT DISTINCT s.key AS stage FROM ({_files('state.json', 'OBJECT')}) c, json_each(c.body) s),
done AS (SELECT stage, count(*) AS done FROM ({_DONE}) GROUP BY stage),
lists AS (
  SELECT 'matches' AS stage, TRY_CAST(e.value ->> '$' AS BIGINT) AS id FROM ({_files('all_match_ids.json', 'ARRAY')}) c, json_each(c.body) e
  UNION ALL SELECT 'events', TRY_CAST(e.value ->> '$' AS BIGINT) FROM ({_files('all_event_ids.json', 'ARRAY')}) c, json_each(c.body) e
  UNION ALL SELECT 'players', TRY_CAST(e.key AS BIGINT) FROM ({_files('all_player_ids.json', 'OBJECT')}) c, json_each(c.body) e
  UNION ALL SELECT 'teams', TRY_CAST(e.key AS BIGINT) FROM ({_files('all_team_ids.json', 'OBJECT')}) c, json_each(c.body) e),
totals AS (SELECT stage, count(DISTINCT id) AS total FROM lists GROUP BY stage),
per AS (
  SELECT stages.stage, coalesce(done.done, 0) AS done, totals.total
  FROM stages LEFT JOIN done USING (stage) LEFT JOIN totals USING (stage))
SELECT stage, done, total,
  CASE WHEN total > 0 THEN floor((done * 2000 + total) / (total * 2)) / 10.0 END AS percent
FROM per
UNION ALL SELECT NULL, coalesce(sum(done), 0), NULL, NULL FROM per
"""

_BASE = "https://arena-stats.example"

CALENDAR_BACKFILL_SQL = f"""
WITH periods AS (
  SELECT 'rankings' AS stage, strftime(d, '%Y-%m-%d') AS period,
    '{_BASE}/ranking/teams/' || year(d) || '/' || lower(strftime(d, '%B')) || '/' || day(d) AS url, false AS open
  FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2012-09-03', TIMESTAMP '2026-07-13', INTERVAL 7 DAY)) AS DATE) AS d)
  UNION ALL
  SELECT 'news', strftime(d, '%Y-%m'), '{_BASE}/news/archive/' || year(d) || '/' || lower(strftime(d, '%B')),
    strftime(d, '%Y-%m') = '2026-07'
  FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2012-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS d)
  UNION ALL
  SELECT 'player_rankings', CAST(y AS VARCHAR), '{_BASE}/news/top-20-players-of-' || y, y = 2026
  FROM (SELECT unnest(generate_series(2012, 2026)) AS y))
SELECT stage, period, url FROM periods p
WHERE open OR NOT EXISTS (SELECT 1 FROM ({_DONE}) d WHERE d.stage = p.stage AND d.item_key = p.period)
"""

_LINKS = f"""
SELECT c.path, CAST(e.key AS INTEGER) AS position,
  CASE WHEN json_type(e.value) = 'OBJECT' THEN 0 ELSE 1 END AS bare,
  TRY_CAST(CASE WHEN json_type(e.value) = 'OBJECT' THEN e.value ->> 'mapstats_id' ELSE e.value ->> '$' END AS BIGINT) AS mapstats_id,
  CASE WHEN json_type(e.value) = 'OBJECT' THEN TRY_CAST(e.value ->> 'match_id' AS BIGINT) END AS match_id,
  CASE WHEN json_type(e.value) = 'OBJECT' THEN TRY_CAST(e.value ->> 'map_number' AS BIGINT) END AS map_number,
  CASE WHEN json_type(e.value) = 'OBJECT' THEN e.value ->> 'map_name' END AS map_name,
  CASE WHEN json_type(e.value) = 'OBJECT' THEN e.value ->> 'mapstats_url' END AS mapstats_url
FROM (SELECT path, body FROM checkpoints WHERE {_FILE} IN ('mapstats_ids.json', 'mapstats_ids.legacy.json')
      AND json_valid(body) AND json_type(body) = 'ARRAY') c, json_each(c.body) e
"""

ORDERED_WORKLIST_SQL = f"""
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mapstats_id ORDER BY bare, path, position) AS rn
    FROM ({_LINKS}) WHERE mapstats_id IS NOT NULL)
  WHERE rn = 1)
SELECT row_number() OVER (ORDER BY mapstats_id) AS position, mapstats_id, match_id,
  coalesce(map_number, 1) AS map_number, coalesce(map_name, 'unknown') AS map_name,
  CASE WHEN mapstats_url IS NULL OR mapstats_url = ''
       THEN '{_BASE}/stats/matches/mapstatsid/' || CAST(mapstats_id AS VARCHAR) || '/match' ELSE mapstats_url END AS mapstats_url
FROM one
"""

SIDE_FANOUT_SQL = f"""
SELECT mapstats_id, match_id, map_number, map_name, side,
  CASE WHEN side = 'overall' THEN mapstats_url
       ELSE mapstats_url || CASE WHEN contains(mapstats_url, '?') THEN '&side=' ELSE '?side=' END || side END AS url
FROM ({ORDERED_WORKLIST_SQL}) w, (SELECT unnest(['overall', 'ct', 't']) AS side) s
"""

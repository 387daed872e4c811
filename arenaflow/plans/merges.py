"""Merge jobs: an incoming batch of match rows (``match_updates``) into the stored ``matches``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arenaflow.functions.text import sql_strip
from arenaflow.operators import merge as G
from arenaflow.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "matches"), read_table(spark, root, "match_updates")


def dedupe_first_job(spark: SparkSession, root: str) -> DataFrame:
    return G.dedupe_first(read_table(spark, root, "match_updates"))


def dedupe_last_job(spark: SparkSession, root: str) -> DataFrame:
    return G.dedupe_last(read_table(spark, root, "match_updates"))


def merge_ignore_job(spark: SparkSession, root: str) -> DataFrame:
    return G.merge_ignore(*_inputs(spark, root))


def merge_replace_job(spark: SparkSession, root: str) -> DataFrame:
    return G.merge_replace(*_inputs(spark, root))


def merge_upsert_job(spark: SparkSession, root: str, supplied: Sequence[str] = G.DEFAULT_SUPPLIED) -> DataFrame:
    return G.merge_upsert(*_inputs(spark, root), supplied=supplied)


def refresh_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return G.refresh_matches(*_inputs(spark, root))


# Reference SQL (DuckDB dialect, tables as views under their own names) for the jobs above.

_COLS = [f'"{c}"' for c in G.MATCH_COLUMNS]
_NON_KEY = [c for c in _COLS if c != '"match_id"']
_VALID = "match_id IS NOT NULL AND match_id <> 0"
_BATCH_COLS = [*_COLS, '"fetched_at"', '"page_url"', '"ordinal"']
# Capture order, then the whole row (NULL lowest) to settle rows tied in capture order.
_SEQ = "fetched_at, page_url, ordinal, " + ", ".join(f"{c} ASC NULLS FIRST" for c in _BATCH_COLS[1:])
_SEQ_DESC = "fetched_at DESC, page_url DESC, ordinal DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in _BATCH_COLS[1:])
# Within one key, the refresh policy orders by capture, then by the match columns only.
_REFRESH_SEQ = "fetched_at, page_url, ordinal, " + ", ".join(f"{c} ASC NULLS FIRST" for c in _NON_KEY)
_REFRESH_SEQ_DESC = "fetched_at DESC, page_url DESC, ordinal DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in _NON_KEY)


def _one_per_key(order: str) -> str:
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY {order}) AS rn "
        f"FROM match_updates WHERE {_VALID}) WHERE rn = 1"
    )


DEDUPE_FIRST_SQL = _one_per_key(_SEQ)
DEDUPE_LAST_SQL = _one_per_key(_SEQ_DESC)

MERGE_IGNORE_SQL = f"""
SELECT {', '.join(_COLS)} FROM matches
UNION ALL
SELECT {', '.join(_COLS)} FROM ({DEDUPE_FIRST_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = b.match_id)
"""

MERGE_REPLACE_SQL = f"""
SELECT {', '.join(_COLS)} FROM matches m
WHERE NOT EXISTS (SELECT 1 FROM match_updates b WHERE b.match_id = m.match_id AND {_VALID.replace('match_id', 'b.match_id')})
UNION ALL
SELECT {', '.join(_COLS)} FROM ({DEDUPE_LAST_SQL})
"""

_SUPPLIED = [f'"{c}"' for c in G.DEFAULT_SUPPLIED]

MERGE_UPSERT_SQL = f"""
WITH b AS ({DEDUPE_LAST_SQL})
SELECT m.match_id, {', '.join(f'CASE WHEN b.match_id IS NOT NULL THEN b.{c} ELSE m.{c} END AS {c}' if c in _SUPPLIED else f'm.{c}' for c in _NON_KEY)}
FROM matches m LEFT JOIN b ON b.match_id = m.match_id
UNION ALL
SELECT b.match_id, {', '.join(f'b.{c}' if c in _SUPPLIED else f'NULL AS {c}' for c in _NON_KEY)}
FROM b WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = b.match_id)
"""

_KEY = "lower(" + sql_strip("coalesce(status, '')") + ")"
_FINISHED = (
    f"({_KEY} IN ('completed','complete','finished') OR ({_KEY} NOT IN ("
    "'completed','complete','finished','live','ongoing','upcoming','scheduled','notstarted','canceled',"
    "'cancelled','postponed') AND (team1_score IS NOT NULL OR team2_score IS NOT NULL)))"
)

REFRESH_MATCHES_SQL = f"""
WITH b AS (
  SELECT *, {_FINISHED} AS fin FROM match_updates
  WHERE {_VALID} AND NOT ({' AND '.join(f'{c} IS NULL' for c in _NON_KEY)})),
ff AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY {_REFRESH_SEQ}) AS rn FROM b WHERE fin) WHERE rn = 1),
ll AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY {_REFRESH_SEQ_DESC}) AS rn FROM b) WHERE rn = 1),
s AS (SELECT *, {_FINISHED} AS fin, TRY_CAST(scraped_at AS TIMESTAMPTZ) AS st FROM matches)
SELECT s.match_id, {', '.join(
    f'CASE WHEN s.fin THEN s.{c} WHEN ff.match_id IS NOT NULL THEN ff.{c} '
    f'WHEN ll.match_id IS NOT NULL AND (s.st IS NULL OR ll.fetched_at > s.st) THEN ll.{c} ELSE s.{c} END AS {c}'
    for c in _NON_KEY)}
FROM s LEFT JOIN ff ON ff.match_id = s.match_id LEFT JOIN ll ON ll.match_id = s.match_id
UNION ALL
SELECT ll.match_id, {', '.join(f'CASE WHEN ff.match_id IS NOT NULL THEN ff.{c} ELSE ll.{c} END AS {c}' for c in _NON_KEY)}
FROM ll LEFT JOIN ff ON ff.match_id = ll.match_id
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = ll.match_id)
"""

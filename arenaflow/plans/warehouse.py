"""Warehouse access jobs: projected table scans and parameterised SQL over the tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arenaflow.sources.tables import table_scan, warehouse_sql

# A caller's report over the warehouse views: matches and maps per event at or above a star rating.
EVENT_REPORT_SQL = """
SELECT m.event_id,
       max(m.event_name)                                AS event_name,
       count(DISTINCT m.match_id)                       AS matches,
       count(r.map_number)                              AS maps,
       sum(CASE WHEN r.team1_score + r.team2_score > 30 THEN 1 ELSE 0 END) AS overtime_maps
FROM wh_matches m
LEFT JOIN wh_map_results r ON r.match_id = m.match_id
WHERE m.event_id IS NOT NULL AND m.stars >= ?
GROUP BY m.event_id
"""


def table_scan_job(
    spark: SparkSession,
    root: str,
    name: str = "matches",
    columns: Sequence[str] | None = ("match_id", "status", "team1_score"),
) -> DataFrame:
    return table_scan(spark, root, name, list(columns) if columns is not None else None)


def warehouse_sql_job(
    spark: SparkSession, root: str, sql: str = EVENT_REPORT_SQL, args: Sequence | dict | None = (1,)
) -> DataFrame:
    return warehouse_sql(spark, root, sql, list(args) if isinstance(args, tuple) else args)

# Reference SQL (DuckDB dialect) for the default projected scan.
TABLE_SCAN_SQL = "SELECT match_id, status, team1_score FROM matches"

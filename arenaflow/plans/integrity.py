"""Validation, foreign-key checks, parent seeding, roster cleaning and table counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import config, schemas
from arenaflow.operators import integrity as I
from arenaflow.functions.text import sql_strip
from arenaflow.operators.roster import ROSTER_COLUMNS, roster_union, split_missing_player
from arenaflow.session import new_run_folder, new_run_id
from arenaflow.sources.tables import read_table

VALIDATED_TABLES = ("match_updates", "roster_history", "world_rankings")


def validate_records_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted and rejected row counts per table and reason; rejected rows go to ``rejects``."""
    out = out or new_run_folder(spark, "validate")
    run_id = new_run_id()
    tables = {name: read_table(spark, root, name) for name in VALIDATED_TABLES}
    for name, df in tables.items():
        reason = I.guard_reasons(name)
        bad = df.withColumn("_reason", reason).where(F.col("_reason").isNotNull())
        url = F.col("page_url") if "page_url" in df.columns else None
        I.write_rejects(I.as_rejects(bad, run_id, name, F.col("_reason"), url), out)
    return I.validation_counts(tables)


def check_foreign_keys_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Kept and refused child rows per parent-child constraint; refused rows go to ``rejects``."""
    out = out or new_run_folder(spark, "foreign_keys")
    run_id = new_run_id()
    parts = []
    for child, column, parent, parent_column in I.FOREIGN_KEYS:
        child_df = read_table(spark, root, child)
        kept, refused = I.check_parent(child_df, column, read_table(spark, root, parent), parent_column)
        I.write_rejects(I.as_rejects(refused, run_id, child, f"missing_parent:{parent}.{parent_column}"), out)
        counts = child_df.agg(
            F.count(F.lit(1)).alias("total")
        ).select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), F.lit(column).alias("column"), "total")
        refused_n = refused.agg(F.count(F.lit(1)).alias("refused")).select(F.lit(child).alias("child"), "refused")
        parts.append(
            counts.join(refused_n, "child").select(
                "child", "parent", "column", (F.col("total") - F.col("refused")).alias("kept"), F.col("refused")
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def seed_parents(matches: DataFrame, children: list[DataFrame], base: str = config.DEFAULT_SITE) -> DataFrame:
    """Stub completed matches for child match ids that have no stored match."""
    ids = children[0].select("match_id")
    for c in children[1:]:
        ids = ids.unionByName(c.select("match_id"))
    missing = ids.where(F.col("match_id").isNotNull()).distinct().join(
        matches.select("match_id").where(F.col("match_id").isNotNull()), "match_id", "left_anti"
    )
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    cols = []
    for field in schemas.schema("matches").fields:
        if field.name == "match_id":
            cols.append(F.col("match_id"))
        elif field.name == "status":
            cols.append(F.lit("completed").alias("status"))
        elif field.name == "source_url":
            cols.append(F.concat(F.lit(base.rstrip("/") + "/matches/"), F.col("match_id").cast("string"), F.lit("/match")).alias("source_url"))
        elif field.name == "scraped_at":
            cols.append(stamp.alias("scraped_at"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return missing.select(*cols)


def seed_parents_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    return seed_parents(
        read_table(spark, root, "matches"),
        [read_table(spark, root, "map_results"), read_table(spark, root, "player_match_stats")],
        base,
    )


def roster_union_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean roster history; rows without a player id go to ``rejects``."""
    out = out or new_run_folder(spark, "roster")
    roster = read_table(spark, root, "roster_history")
    _, missing = split_missing_player(roster.select(*ROSTER_COLUMNS))
    I.write_rejects(I.as_rejects(missing, new_run_id(), "roster_history", "missing_player_id"), out)
    return roster_union(roster)


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a key column with their row counts; NULL is one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def distinct_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_keys(read_table(spark, root, "roster_history"), "player_id")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table plus a grand total row (``table_name`` NULL)."""
    parts = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        parts = part if parts is None else parts.unionByName(part)
    total = parts.agg(F.lit(None).cast("string").alias("table_name"), F.sum("rows").cast("bigint").alias("rows"))
    return parts.unionByName(total)


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_counts({name: read_table(spark, root, name) for name in schemas.WAREHOUSE_TABLES})


# Reference SQL (DuckDB dialect, tables as views under their own names) for the jobs above.

DISTINCT_KEYS_SQL = "SELECT player_id, count(*) AS count FROM roster_history GROUP BY player_id"

TABLE_COUNTS_SQL = (
    " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in schemas.WAREHOUSE_TABLES)
    + " UNION ALL SELECT NULL, ("
    + " + ".join(f"(SELECT count(*) FROM {t})" for t in schemas.WAREHOUSE_TABLES)
    + ")"
)

VALIDATE_RECORDS_SQL = f"""
SELECT 'match_updates' AS table_name,
  CASE WHEN match_id IS NULL OR match_id = 0 THEN 'missing_id' ELSE 'ok' END AS reason, count(*) AS rows
FROM match_updates GROUP BY 2
UNION ALL
SELECT 'roster_history', CASE WHEN player_id IS NULL THEN 'missing_player_id' ELSE 'ok' END, count(*)
FROM roster_history GROUP BY 2
UNION ALL
SELECT 'world_rankings',
  CASE WHEN rank IS NULL OR team_name IS NULL OR {sql_strip('team_name')} = '' THEN 'missing_rank_or_name' ELSE 'ok' END,
  count(*)
FROM world_rankings GROUP BY 2
"""


def _fk_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    present = f"EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})"
    return (
        f"SELECT '{child}' AS child, '{parent}' AS parent, '{column}' AS \"column\", "
        f"count(*) FILTER (WHERE c.{column} IS NULL OR {present}) AS kept, "
        f"count(*) FILTER (WHERE c.{column} IS NOT NULL AND NOT {present}) AS refused "
        f"FROM {child} c"
    )


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(_fk_sql(*fk) for fk in I.FOREIGN_KEYS)

ROSTER_UNION_SQL = """
WITH r AS (
  SELECT team_id, player_id, player_name, date_joined, date_left, is_active, is_coach
  FROM roster_history WHERE player_id IS NOT NULL),
cur AS (SELECT DISTINCT team_id, player_id FROM r WHERE is_active = 1 AND date_joined IS NULL AND date_left IS NULL),
kept AS (
  SELECT * FROM r
  WHERE NOT (date_joined IS NOT NULL AND date_left IS NULL
             AND EXISTS (SELECT 1 FROM cur WHERE cur.team_id = r.team_id AND cur.player_id = r.player_id)))
SELECT team_id, player_id, player_name, date_joined, date_left, is_active, is_coach FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id, player_id, date_joined, date_left, is_coach
                               ORDER BY is_active DESC, player_name) AS rn
  FROM kept)
WHERE rn = 1
"""

# Reference SQL for parent seeding with the default site. ``scraped_at`` is the time of the run, so
# it is NULL here and left out of comparisons.
SEED_PARENTS_SQL = f"""
WITH ids AS (
  SELECT match_id FROM map_results WHERE match_id IS NOT NULL
  UNION SELECT match_id FROM player_match_stats WHERE match_id IS NOT NULL)
SELECT match_id, NULL AS date, NULL AS timestamp, NULL AS team1_id, NULL AS team2_id, NULL AS team1_name,
  NULL AS team2_name, NULL AS team1_score, NULL AS team2_score, NULL AS winner_id, NULL AS format,
  NULL AS event_id, NULL AS event_name, NULL AS lan, NULL AS stars, 'completed' AS status,
  '{config.DEFAULT_SITE}/matches/' || match_id || '/match' AS source_url, NULL AS scraped_at
FROM ids WHERE match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
"""

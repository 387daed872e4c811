"""Row guards, the rejects table and foreign-key checks.

Rows that fail a guard are never silently dropped: they go to a ``rejects`` table with the run id,
stage, a reason and the row itself as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.text import strip

from arenaflow import schemas


def as_rejects(df: DataFrame, run_id: str, stage: str, reason: Column | str, url: Column | None = None) -> DataFrame:
    """Shape rejected rows like the ``rejects`` table: run, stage, url, reason and the row as JSON.

    Columns whose name starts with ``_`` are working columns and stay out of the JSON.
    """
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    url_col = url if url is not None else F.lit(None).cast("string")
    return df.select(
        F.lit(run_id).alias("run_id"),
        F.lit(stage).alias("stage"),
        url_col.cast("string").alias("url"),
        reason_col.cast("string").alias("reason"),
        F.to_json(
            F.struct(*[F.col(c) for c in df.columns if not c.startswith("_")]), {"ignoreNullFields": "false"}
        ).alias("record_json"),
    )


def write_rejects(rejects: DataFrame, folder: str) -> str:
    """Append rejected rows to ``{folder}/rejects.parquet`` and return its path."""
    path = f"{folder.rstrip('/')}/rejects.parquet"
    rejects.select(*schemas.columns("rejects")).write.mode("append").parquet(path)
    return path


def missing_id(c: Column) -> Column:
    """An id that counts as missing: NULL or 0."""
    return c.isNull() | (c == 0)


# Guards per table: (reason, predicate that makes a row fail).
def guard_reasons(table: str) -> Column:
    if table == "match_updates" or table == "matches":
        return F.when(missing_id(F.col("match_id")), F.lit("missing_id"))
    if table == "roster_history":
        return F.when(F.col("player_id").isNull(), F.lit("missing_player_id"))
    if table == "world_rankings":
        name = strip(F.col("team_name"))
        return F.when(F.col("rank").isNull() | name.isNull() | (name == ""), F.lit("missing_rank_or_name"))
    raise ValueError(f"no guard defined for {table!r}")


def validation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and reason (``ok`` for accepted rows); one partial aggregate per table."""
    parts = []
    for name, df in tables.items():
        reason = F.coalesce(guard_reasons(name), F.lit("ok"))
        parts.append(df.select(F.lit(name).alias("table_name"), reason.alias("reason")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


# Parent-child constraints that the integrity report covers: (child, column, parent, parent column).
FOREIGN_KEYS = (
    ("map_results", "match_id", "matches", "match_id"),
    ("player_match_stats", "match_id", "matches", "match_id"),
    ("roster_history", "team_id", "teams", "team_id"),
)


def check_parent(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> tuple[DataFrame, DataFrame]:
    """``(kept, refused)``: a child row passes when its key is NULL or present in the parent.

    The parent side is reduced to its distinct keys first, so the join moves one small column; Spark's
    adaptive execution broadcasts it when it is small and shuffles otherwise.
    """
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    cond = child[column] == keys["_pk"]
    present = child.join(keys, cond, "left_semi")
    absent = child.join(keys, cond, "left_anti")
    kept = child.where(F.col(column).isNull()).unionByName(present)
    refused = absent.where(F.col(column).isNotNull())
    return kept, refused

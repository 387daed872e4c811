"""What changed: between two snapshots of the matches, and in a player's career."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.operators import entity_pages as E
from arenaflow.operators import merge as G
from arenaflow.operators.choose import pick
from arenaflow.operators.extract import kept
from arenaflow.operators.pages import read_pages
from arenaflow.plans.snapshot import SNAPSHOT_COLUMNS, snapshot
from arenaflow.sources.tables import read_table


def snapshot_changes(matches: DataFrame, updates: DataFrame, source: str, as_of) -> DataFrame:
    """Rows to add to, change in or remove from the match snapshot once ``updates`` are merged.

    ``change`` says which; ``changed_columns`` names the columns of a changed row that differ. The other columns hold
    the new values, or NULL for a removed row. Only matches named by an update are compared, since no other can change.
    """
    named = G.valid_batch(updates).select("match_id").distinct()
    before = matches.join(named, "match_id", "left_semi")
    details = [c for c in SNAPSHOT_COLUMNS if c != "match_id"]
    old, new = (
        snapshot(rows, source, as_of).select("match_id", F.struct(*details).alias(side))
        for rows, side in ((before, "old"), (G.refresh_matches(before, updates), "new"))
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in details])
    )
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    change = F.when(added, "added").when(removed, "removed").when(F.size(differing) > 0, "changed")
    return old.join(new, "match_id", "full").select(
        "match_id", change.alias("change"),
        F.when(added | removed, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"), "new.*",
    ).where(F.col("change").isNotNull())


def snapshot_changes_job(
    spark: SparkSession, root: str, source: str = config.DEFAULT_SOURCE, as_of=None
) -> DataFrame:
    """Changes of the published snapshot by the waiting match updates."""
    updates = read_table(spark, root, "match_updates")
    return snapshot_changes(read_table(spark, root, "matches"), updates, source, config.as_date(as_of))


STATE = ["team_id", "role", "is_retired"]


def player_history(pages: DataFrame, players: DataFrame) -> DataFrame:
    """Spells of each player in one team, role and state of retirement, from all captures of their profile.

    A stored player counts as one more observation at the time it was loaded, unless a capture has the same time. A
    spell ends when the next begins; the last one is open. Returning to an earlier team starts a new spell.
    """
    columns = ["player_id", "at", "nickname", "team_name", *STATE]
    seen = kept(E.player_rows(pages, latest=False)).withColumn("at", F.col("fetched_at"))
    stored = players.withColumn("at", F.try_to_timestamp("scraped_at"))
    observed = seen.select(*columns, F.lit(0).alias("stored")).unionByName(stored.select(*columns, F.lit(1).alias("stored")))
    observed = pick(observed.where(F.col("at").isNotNull()), ["player_id", "at"], [F.col("stored")])

    in_time = Window.partitionBy("player_id").orderBy("at")
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.lag(c).over(in_time)) for c in STATE])
    begins = F.when((F.row_number().over(in_time) == 1) | differs, 1).otherwise(0)
    numbered = observed.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_time))
    spells = numbered.groupBy("player_id", "spell").agg(
        F.min("at").alias("valid_from"), F.count("*").alias("captures"),
        F.max_by(F.struct("nickname", "team_name", *STATE), "at").alias("last"),
    )
    ends = F.lead("valid_from").over(Window.partitionBy("player_id").orderBy("valid_from"))
    return spells.withColumn("valid_to", ends).select(
        "player_id", "valid_from", "valid_to", "last.nickname", "last.team_id", "last.team_name", "last.role",
        "last.is_retired", "captures",
    )


def player_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Dated history of all players with a captured profile or a stored row."""
    return player_history(read_pages(spark, root), read_table(spark, root, "players"))

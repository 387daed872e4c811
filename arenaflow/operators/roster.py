"""Roster history cleaning: current members plus past stints, without duplicate open stints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.operators.choose import pick

ROSTER_KEY = ["team_id", "player_id", "date_joined", "date_left", "is_coach"]
ROSTER_COLUMNS = ["team_id", "player_id", "player_name", "date_joined", "date_left", "is_active", "is_coach"]


def split_missing_player(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(with_player, without_player)``: rows without a player id cannot be keyed and are rejected."""
    return roster.where(F.col("player_id").isNotNull()), roster.where(F.col("player_id").isNull())


def roster_union(roster: DataFrame) -> DataFrame:
    """Current members ∪ past stints, minus open stints of current members, de-duplicated.

    A current member has ``is_active = 1`` and no dates; an open stint has a join date and no leave
    date. Rows equal in ``(team_id, player_id, date_joined, date_left, is_coach)`` — NULLs comparing
    equal, as grouping does — collapse to one, preferring the larger ``is_active`` then the smaller
    ``player_name``.
    """
    rows, _ = split_missing_player(roster.select(*ROSTER_COLUMNS))
    current = (F.col("is_active") == 1) & F.col("date_joined").isNull() & F.col("date_left").isNull()
    open_stint = F.col("date_joined").isNotNull() & F.col("date_left").isNull()
    members = rows.where(current).select("team_id", "player_id").distinct()
    open_rows = rows.where(open_stint).join(members, ["team_id", "player_id"], "left_anti")
    others = rows.where(~open_stint)
    kept = others.unionByName(open_rows)
    return pick(kept, ROSTER_KEY, [-F.col("is_active"), F.col("player_name")]).select(*ROSTER_COLUMNS)

"""Run-state files stored as rows: done sets, id lists, slug maps and scoreboard link records.

A state file is a ``checkpoints`` row (``path``, ``body``, ``modified_at``). Rows are grouped by file
name (the path after its last ``/``); every row with that name contributes, and a body that is not
valid JSON (a torn write, for example) is ignored. Parsing is ``from_json`` with a declared schema,
so the bodies never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_FILE = "state.json"
MATCH_IDS_FILE = "all_match_ids.json"
EVENT_IDS_FILE = "all_event_ids.json"
PLAYER_IDS_FILE = "all_player_ids.json"
TEAM_IDS_FILE = "all_team_ids.json"
MAPSTATS_FILES = ("mapstats_ids.json", "mapstats_ids.legacy.json")

_LINK_SCHEMA = "mapstats_id string, match_id string, map_number string, map_name string, mapstats_url string"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


# Spark's parser takes more than JSON allows unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column) -> Column:
    """Whether the whole text is one JSON value; by themselves Spark's parsers accept text after the first value."""
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", STRICT)
    return F.coalesce(F.size(listed) == 2, F.lit(False))


def named(checkpoints: DataFrame, *names: str) -> DataFrame:
    """Rows of the files with one of the given names and a valid body (``path`` and ``body``)."""
    chosen = file_name(F.col("path")).isin(*names)
    return checkpoints.where(chosen & is_json(F.col("body"))).select("path", "body")


def done_items(checkpoints: DataFrame) -> DataFrame:
    """One row per distinct ``(stage, item_key)`` recorded as done in ``state.json`` files.

    Stage names and keys are kept as written; numbers become their decimal text.
    """
    parsed = named(checkpoints, STATE_FILE).select(
        F.from_json("body", "map<string, string>").alias("state")
    )
    # Each stage is read by itself, so one that holds no list leaves the others whole.
    stages = parsed.select(F.explode("state").alias("stage", "list"))
    stages = stages.select("stage", F.from_json("list", "array<string>").alias("items"))
    items = stages.select("stage", F.explode_outer("items").alias("item_key"))
    return items.where(F.col("item_key").isNotNull()).distinct()


def stages_present(checkpoints: DataFrame) -> DataFrame:
    """Distinct stage names that appear in any ``state.json`` (even with an empty list)."""
    parsed = named(checkpoints, STATE_FILE).select(F.from_json("body", "map<string, string>").alias("state"))
    return parsed.select(F.explode(F.map_keys("state")).alias("stage")).distinct()


def id_list(checkpoints: DataFrame, name: str, match_suffix: bool = False) -> DataFrame:
    """Integer ids listed in JSON array files (one row per listed id, repeats kept)."""
    if match_suffix:
        files = checkpoints.where(F.col("path").endswith(name) & is_json(F.col("body"))).select("path", "body")
    else:
        files = named(checkpoints, name)
    items = files.select(F.explode(F.from_json("body", "array<string>")).alias("item"))
    return items.select(F.col("item").try_cast("bigint").alias("id")).where(F.col("id").isNotNull())


def slug_map(checkpoints: DataFrame, name: str) -> DataFrame:
    """``(id, slug, path)`` from JSON objects mapping id text to slug."""
    files = named(checkpoints, name)
    entries = files.select("path", F.explode(F.from_json("body", "map<string, string>")).alias("key", "slug"))
    return entries.select(F.col("key").try_cast("bigint").alias("id"), "slug", "path").where(F.col("id").isNotNull())


def scoreboard_link_records(checkpoints: DataFrame) -> DataFrame:
    """Scoreboard link records and legacy bare ids, with their file path and position.

    An object element is a full record (``bare = 0``); a bare integer is an id only (``bare = 1``).
    """
    files = named(checkpoints, *MAPSTATS_FILES)
    elems = files.select("path", F.posexplode(F.from_json("body", "array<string>")).alias("position", "elem"))
    rec = F.from_json(F.col("elem"), _LINK_SCHEMA)
    is_object = F.ltrim(F.col("elem")).startswith("{")
    return elems.select(
        "path",
        "position",
        F.when(is_object, 0).otherwise(1).alias("bare"),
        F.when(is_object, rec["mapstats_id"]).otherwise(F.col("elem")).try_cast("bigint").alias("mapstats_id"),
        F.when(is_object, rec["match_id"].try_cast("bigint")).alias("match_id"),
        F.when(is_object, rec["map_number"].try_cast("bigint")).alias("map_number"),
        F.when(is_object, rec["map_name"]).alias("map_name"),
        F.when(is_object, rec["mapstats_url"]).alias("mapstats_url"),
    )

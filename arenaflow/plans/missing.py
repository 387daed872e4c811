"""Every page still to be captured to complete the warehouse, over all stages of a crawl."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.functions import urls as U
from arenaflow.operators import worklist as W
from arenaflow.operators.choose import pick
from arenaflow.operators.pages import page_key, page_kind, read_all_pages, route
from arenaflow.sources import checkpoints as C
from arenaflow.sources.tables import read_table

# Stages whose items are periods; what is done and what is still open is settled when they are listed.
CALENDAR = ("rankings", "news", "player_rankings")


def _identity(url: Column) -> list[Column]:
    """What a page shows, whatever host and slug its URL has: kind, id or period, and side of a scoreboard."""
    path = U.site_path(url)
    side = F.lower(F.regexp_extract(url, r"(?i)[?&]side=(ct|t)(?:[&#]|$)", 1))
    return [page_kind(path).alias("kind"), F.coalesce(page_key(path), path).alias("page"), side.alias("side")]


def player_slugs(checkpoints: DataFrame, stats: DataFrame) -> DataFrame:
    """Known players with their slug: the listed one (of the first file by path), else one made of the id."""
    listed = C.slug_map(checkpoints, C.PLAYER_IDS_FILE).select("id", "slug", "path")
    seen = stats.select(F.col("player_id").alias("id")).distinct()
    seen = seen.select("id", F.lit(None).cast("string").alias("slug"), F.lit(None).cast("string").alias("path"))
    first = pick(listed.unionByName(seen), ["id"], [F.col("path").isNull(), F.col("path")])
    default = F.concat(F.lit("player-"), F.col("id").cast("string"))
    return first.select("id", F.coalesce("slug", default).alias("slug"))


def missing_pages(
    tables: dict[str, DataFrame], captured: DataFrame, as_of=None, base: str = config.DEFAULT_SITE
) -> DataFrame:
    """(stage, item_key, url) of pages that no usable capture shows and whose item isn't recorded as done.

    ``tables`` holds the run-state files and stored tables by name, ``captured`` the URLs of usable captures. Items
    with id 0 are left out.
    """
    checkpoints, base = tables["checkpoints"], base.rstrip("/")

    def pages(stage: str, items: DataFrame, *paths: str) -> DataFrame:
        """Pages of items (id, slug) below the site, one for each path."""
        urls = F.explode(F.array(*[F.concat(F.lit(f"{base}/{p}/"), F.col("id").cast("string"), F.lit("/"), "slug") for p in paths]))
        return items.select(F.lit(stage).alias("stage"), F.col("id").cast("string").alias("item_key"), urls.alias("url"))

    def named(stage: str, rows: DataFrame, key: str, url: Column | None = None) -> DataFrame:
        url = F.col("url") if url is None else url
        return rows.select(F.lit(stage).alias("stage"), F.col(key).cast("string").alias("item_key"), url.alias("url"))

    def unknown(items: DataFrame, table: str, key: str) -> DataFrame:
        return items.join(tables[table].select(F.col(key).alias("id")), "id", "left_anti")

    players = player_slugs(checkpoints, tables["player_match_stats"])
    teams = W.entity_universe(checkpoints, tables["matches"]).select(F.col("team_id").alias("id"), "slug")
    unplayed = tables["matches"].join(tables["map_results"].select("match_id"), "match_id", "left_anti")
    event = F.concat(F.lit(f"{base}/events/"), F.col("event_id").cast("string"), F.lit("/event"))
    wanted = [
        named("match_detail", W.lookup_urls(unplayed, base), "match_id"),
        named("match_stats", W.side_fanout(W.worklist_records(checkpoints, base)), "mapstats_id"),
        pages("players", unknown(players, "players", "player_id"), "player"),
        pages("player_stats", players, "stats/players", "stats/players/events", "stats/players/maps"),
        pages("teams", unknown(teams, "teams", "team_id"), "team"),
        pages("roster_history", teams, "team"),
        pages("team_stats", teams, "stats/teams", "stats/teams/maps"),
        named("event_detail", tables["tournaments"], "event_id", F.when(F.col("source_url") != "", F.col("source_url")).otherwise(event)),
        W.calendar_backfill(checkpoints, as_of, base).select("stage", F.col("period").alias("item_key"), "url"),
    ]
    every = reduce(DataFrame.unionByName, wanted).where(F.col("item_key") != "0")
    done = C.done_items(checkpoints).where(~F.col("stage").isin(*CALENDAR))
    pending = every.join(done, ["stage", "item_key"], "left_anti")
    shown = captured.select(*_identity(F.col("url"))).distinct()
    return pending.select("*", *_identity(F.col("url"))).join(shown, ["kind", "page", "side"], "left_anti").select("stage", "item_key", "url")


def missing_pages_job(spark: SparkSession, root: str, as_of=None, base: str = config.DEFAULT_SITE) -> DataFrame:
    """The pages to capture next, from the run-state files, stored tables and captures of a folder."""
    names = ("checkpoints", "matches", "map_results", "player_match_stats", "players", "teams", "tournaments")
    tables = {name: read_table(spark, root, name) for name in names}
    captured = route(read_all_pages(spark, root)).where(F.col("usable") == 1).select("url")
    return missing_pages(tables, captured, as_of, base)

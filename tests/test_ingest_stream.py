"""Continuous ingestion: stopped and resumed over several page kinds, it equals one batch load, and writes little."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from arenaflow.operators.pages import read_all_pages, route
from arenaflow.plans import ingest
from arenaflow.sources.tables import read_table
from arenaflow.streaming import refresh as R
from arenaflow.streaming.versions import version_path
from tests.conftest import rows_of

TABLES = ("matches", "tournaments", "map_results", "roster_history", "player_match_stats", "world_rankings", "event_teams")
# Stored rows of these tables are never overwritten, so a row's details depend on which load had it first.
FIRST_STAYS = {"teams": "team_id", "players": "player_id", "news": "news_id"}


def _plain(df):
    return rows_of(df.drop("scraped_at"))  # the load time of a run


def test_a_stopped_stream_equals_one_load(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out = f"{folder}/source", f"{folder}/out"
    pages = read_all_pages(spark, sf0001).checkpoint()
    for name in ("matches", "teams", "players", "tournaments"):
        read_table(spark, sf0001, name).write.parquet(f"{source}/{name}.parquet")
    pages.limit(0).write.parquet(f"{source}/stats_pages.parquet")
    # Pages arrive in the order of their capture, the last day's only after the stream has stopped.
    late = F.col("fetched_at") >= F.date_trunc("day", F.lit(pages.agg(F.max("fetched_at")).first()[0]))
    for part in (pages.where(~late), pages.where(late)):
        part.coalesce(1).write.mode("append").parquet(f"{source}/raw_pages.parquet")
        report = {r["table_name"]: r for r in R.ingest_pages(spark, source, out).collect()}
    streamed = R.streamed_tables(spark, source, out)
    assert streamed.last == 1

    whole = f"{folder}/whole"
    ingest.ingest_batch(spark, source, out=whole, pages=pages)
    for name in TABLES:
        assert _plain(streamed.read(name)) == _plain(read_table(spark, whole, name)), name
        assert report[name]["rows_after"] == streamed.read(name).count()
    for name, key in FIRST_STAYS.items():
        assert rows_of(streamed.read(name).select(key)) == rows_of(read_table(spark, whole, name).select(key)), name

    # The second load wrote only the ranges of the keys on its own pages.
    written = version_path(f"{out}/warehouse/data/players", 1)
    ranges = len([d for d in os.listdir(written) if d.startswith("range=")]) if os.path.exists(written) else 0
    late_players = route(pages.where(late)).where("kind = 'player'").select("item_key").distinct().count()
    assert ranges <= late_players

"""Batch ingestion: replays change nothing, loaded pages are skipped, and open events are refreshed."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from arenaflow import schemas
from arenaflow.operators.pages import read_all_pages
from arenaflow.plans import ingest
from arenaflow.sources.tables import read_table


def _rows(spark, folder, name):
    df = read_table(spark, folder, name)
    keep = [c for c in df.columns if c != "scraped_at"]  # the load time of a run
    return Counter(tuple(r) for r in df.select(*keep).collect())


def _report(df):
    return {r["table_name"]: r for r in df.collect()}


def test_replay_changes_nothing(spark, sf0001):
    first = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    second = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = read_all_pages(spark, sf0001)
    report = _report(ingest.ingest_batch(spark, sf0001, out=first, skip_done=False))
    assert {d.table for d in ingest.DOMAINS} == set(report)
    assert report["matches"]["rows_after"] >= report["matches"]["rows_before"]
    again = _report(ingest.ingest_batch(spark, first, out=second, pages=pages, skip_done=False))
    for name in report:
        assert again[name]["rows_before"] == report[name]["rows_after"], name
        assert _rows(spark, first, name) == _rows(spark, second, name), name
    assert set(schemas.WAREHOUSE_TABLES) <= set(report) | {"scoreboard_links"}


# Made-up pages of one event and its participants.
def _listing(place):
    return f"<div class='event-card'><a href='/events/77/cup'><span class='name'>Cup</span></a><span class='location'>{place}</span></div>"


def test_loaded_pages_are_skipped_and_open_events_completed(spark):
    day = dt.datetime(2026, 1, 5, 12)
    tables = ["tournaments", "players", "player_event_stats"]

    def run(root, rows):
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        pages = spark.createDataFrame([(u, h, t, 200) for u, h, t in rows], schemas.TABLE_DDL["raw_pages"])
        ingest.ingest_batch(spark, root, out=out, pages=pages, domains=tables)
        staged = spark.read.schema("url string, kind string").parquet(f"{out}/staged_pages")
        return out, {r["url"] for r in staged.collect()}

    stats = (
        "<table class='stats-table'><tbody><tr><td><a href='/events/77/cup'>Cup</a></td>"
        "<td>3</td><td>60</td><td>1.1</td><td>1.2</td></tr></tbody></table>"
    )
    rows = [("/events", _listing("Oslo"), day), ("/stats/players/events/5/ann", stats, day)]
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, read = run(empty, rows)
    assert read == {"/events", "/stats/players/events/5/ann"}
    event = read_table(spark, first, "tournaments").first()
    assert (event["event_id"], event["is_completed"], event["location"]) == (77, 0, "Oslo")
    refused = spark.read.parquet(f"{first}/rejects.parquet").collect()
    assert [r["reason"] for r in refused] == ["missing_parent:players.player_id"]

    # The listing is loaded; the player's page waits for the player.
    rows.append(("/player/5/ann", "<h1 class='playerNickname'>ann</h1>", day))
    second, read = run(first, rows)
    assert read == {"/stats/players/events/5/ann", "/player/5/ann"}
    assert read_table(spark, second, "player_event_stats").count() == 1

    # Nothing is left to do until the event appears in the archive; it then stays completed.
    third, read = run(second, rows)
    assert read == set() and read_table(spark, third, "tournaments").count() == 1
    later = day + dt.timedelta(days=9)
    fourth, read = run(third, [*rows, ("/events/archive?offset=0", _listing("Rome"), later)])
    event = read_table(spark, fourth, "tournaments").first()
    assert (event["is_completed"], event["location"]) == (1, "Rome")
    fifth, _ = run(fourth, [("/events", _listing("Oslo"), later + dt.timedelta(days=1))])
    assert read_table(spark, fifth, "tournaments").first()["is_completed"] == 1

"""Changes of the snapshot put into the old one give the new one; player histories on made-up captures."""

from __future__ import annotations

import datetime as dt

from arenaflow import schemas
from arenaflow.config import as_date
from arenaflow.operators import merge as G
from arenaflow.plans import changes
from arenaflow.plans.snapshot import SNAPSHOT_COLUMNS, snapshot
from arenaflow.sources.tables import read_table
from tests.conftest import rows_of


def test_changes_turn_the_old_snapshot_into_the_new_one(spark, sf001):
    matches, updates, day = read_table(spark, sf001, "matches"), read_table(spark, sf001, "match_updates"), as_date(None)
    found = changes.snapshot_changes(matches, updates, "arena", day).checkpoint()
    old = snapshot(matches, "arena", day)
    kinds = {r["change"]: r["count"] for r in found.groupBy("change").count().collect()}
    assert kinds["added"] > 0 and kinds["changed"] > 0
    put = found.where("change != 'removed'").select(*SNAPSHOT_COLUMNS)
    assert rows_of(old.join(found, "match_id", "left_anti").unionByName(put)) == rows_of(snapshot(G.refresh_matches(matches, updates), "arena", day))
    before = {r["match_id"]: r for r in old.collect()}
    for row in found.where("change = 'changed'").collect():
        assert row["changed_columns"] == [c for c in SNAPSHOT_COLUMNS if row[c] != before[row["match_id"]][c]] != []
    assert changes.snapshot_changes(matches, updates.limit(0), "arena", day).collect() == []


def test_player_spells(spark):
    def page(day, team, role="Rifler", name="ann"):
        html = f"<h1 class='playerNickname'>{name}</h1><div class='playerTeam'><a href='/team/{team}/t'>T{team}</a></div><span class='playerPosition'>{role}</span>"
        return "/player/5/ann", html, dt.datetime(2026, 1, day), 200

    captured = [page(1, 1), page(3, 1, name="Ann"), page(5, 2), page(7, 1), page(7, 1), ("/player/5/ann", None, dt.datetime(2026, 1, 8), 200)]
    stored = [
        {"player_id": 5, "nickname": "x", "team_id": 1, "team_name": "T1", "role": "Rifler", "is_retired": 1, "scraped_at": "2026-01-09T00:00:00Z"},
        {"player_id": 6, "nickname": "y", "is_retired": 0, "scraped_at": "2026-01-02T00:00:00Z"},
        {"player_id": 7, "nickname": "z", "is_retired": 0, "scraped_at": "unknown"},
    ]
    pages = spark.createDataFrame(captured, schemas.TABLE_DDL["raw_pages"])
    got = changes.player_history(pages, spark.createDataFrame(stored, schemas.schema("players"))).collect()
    rows = sorted((r["player_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["nickname"], r["team_id"], r["is_retired"], r["captures"]) for r in got)
    assert rows == [
        (5, 1, 5, "Ann", 1, 0, 2), (5, 5, 7, "ann", 2, 0, 1), (5, 7, 9, "ann", 1, 0, 1), (5, 9, None, "x", 1, 1, 1),
        (6, 2, None, "y", None, 0, 1),
    ]

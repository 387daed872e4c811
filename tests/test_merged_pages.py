"""Event refresh, claimed maps, rosters, scoreboards by side and team strength on small built tables.

All pages, names and results here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.operators import entity_pages as E
from arenaflow.plans import analysis
from arenaflow.streaming import refresh as R

SITE = "https://stats.example"


def pages(spark, *captures):
    """Captures given as (path, day of January, html)."""
    rows = [(SITE + path, html, dt.datetime(2026, 1, day), 200) for path, day, html in captures]
    return spark.createDataFrame(rows, schemas.TABLE_DDL["raw_pages"]).coalesce(1)


def test_a_card_may_be_the_link_itself(spark):
    html = "<div><a class='small-Event x' href='/events/8/cup'><span class='name'>Cup</span><span class='location'>Oslo</span></a></div>"
    (event,) = E.event_updates(pages(spark, ("/events", 1, html + "<a href='/events/9/x'>no card</a>"))).collect()
    assert (event["event_id"], event["name"], event["location"], event["source_url"][-13:]) == (8, "Cup", "Oslo", "/events/8/cup")


def test_a_rank_is_read_next_to_its_own_link(spark):
    html = "<div class='article-body'><p><b>#5 <a href='/player/1/a'>a</a></b> and <b>#7 <a href='/player/2/b'>b</a></b></p></div>"
    captured = pages(spark, ("/news/top-20-players-of-2024", 1, html))
    assert {(r["player_id"], r["rank"]) for r in E.infer_ranks(captured).collect()} == {(1, 5), (2, 7)}


def card(event, name, extra=""):
    return f"<div class='Event-card tier-1'><a href='/events/{event}/x'><span class='name'>{name}</span></a>{extra}</div>"


def tournaments(spark, *rows):
    full = [{"event_id": e, "name": n, "is_completed": c, "scraped_at": at} for e, n, c, at in rows]
    return spark.createDataFrame(full, schemas.schema("tournaments"))


def test_events_are_refreshed_whatever_the_order_of_arrival(spark):
    stored = tournaments(
        spark,
        (1, "closed", 1, "2026-01-01T00:00:00+00:00"),
        (2, "open", 0, "2026-01-20T00:00:00+00:00"),
        (3, "open", 0, "2026-01-04T00:00:00+00:00"),
        (4, "newer", 0, "2026-01-20T00:00:00+00:00"),
    )
    early = pages(spark, ("/events/archive?offset=0", 5, card(1, "late") + card(2, "first result")), ("/events", 5, card(3, "seen")))
    late = pages(
        spark,
        ("/events/archive?offset=0", 9, card(2, "second result")),
        ("/events", 9, card(3, "seen again", "<span class='participants'>16 teams</span>") + card(4, "old") + card(5, "new")),
    )
    found = []
    for first, second in ((early, late), (late, early)):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        source, out = f"{folder}/pages", f"{folder}/out"
        for part in (first, second):  # the second part arrives after the stream has stopped
            part.write.mode("append").parquet(source)
            merged = R.run_refresh_stream(
                spark, stored, source, out, source_schema=schemas.TABLE_DDL["raw_pages"], policy=R.EVENTS
            )
        found.append({r["event_id"]: (r["name"], r["is_completed"], r["tier"], r["num_teams"]) for r in merged.collect()})
    assert found[0] == found[1] == {
        1: ("closed", 1, None, None),
        2: ("first result", 1, "tier 1", None),
        3: ("seen again", 0, "tier 1", 16),
        4: ("newer", 0, None, None),
        5: ("new", 0, "tier 1", None),
    }


def claims(*rows):
    body = "".join(f"<tr><td><a href='/events/{e}/x'>e{e}</a></td><td>9</td><td>{m}</td><td>1</td><td>1</td></tr>" for e, m in rows)
    head = "<th>Event</th><th>Rounds</th><th>MAPS</th><th>Rating</th><th>ADR</th>"
    return f"<table class='stats-table'><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"


def test_claimed_maps_are_compared_with_stored_scoreboards(spark):
    captured = pages(
        spark,
        ("/stats/players/events/7/a", 1, claims((1, 99))),
        ("/stats/players/events/7/b", 2, claims((1, 5), (1, 3), (2, "-"))),
        ("/stats/players/events/8/c", 2, "<p>no table</p>"),
    )
    matches = spark.createDataFrame([(10, 1), (11, 4), (12, None)], "match_id bigint, event_id bigint")
    boards = [(10, 1, 7), (10, 2, 7), (11, 1, 7), (12, 1, 7), (11, 1, 8), (11, 1, 9)]
    stats = spark.createDataFrame([(*b, "overall") for b in boards], "match_id bigint, map_number bigint, player_id bigint, side string")
    got = {tuple(r) for r in analysis.player_event_coverage(captured, matches, stats).collect()}
    assert got == {(7, 1, "e1", 3, 2, 1), (7, 2, "e2", None, 0, None), (7, 4, None, 0, 1, 0), (8, 4, None, 0, 1, 0)}


def test_rosters_hold_members_and_closed_stints(spark):
    def stint(player, joined, left, role=""):
        return (
            f"<div class='change-row'><a href='/player/{player}/p'>p{player}</a> {role}"
            f"<span class='date'>{joined}</span><span class='date'>{left}</span></div>"
        )

    html = (
        "<div class='Squad-Member'><a href='/player/1/p'>p1</a></div><div class='squad-member coach'><a href='/player/2/p'>p2</a></div>"
        "<h2>Lineup changes</h2><section>"
        + stint(1, "2025-01-01", "present") + stint(1, "2023-01-01", "2024-01-01") + stint(3, "2022-01-01", "Present", "Coach")
        + "<div class='change-row'>unknown</div></section>" + stint(4, "2020-01-01", "2021-01-01")
    )
    rows = E.memberships(pages(spark, ("/team/5/x", 1, "<div class='squad-member'><a href='/player/9/p'>p9</a></div>"), ("/team/5", 2, html)))
    assert rows.where("player_id IS NULL").count() == 1
    got = {(r[0], r[1], str(r[3]), str(r[4]), r[5], r[6]) for r in E.roster_of(rows).collect()}
    assert got == {
        (5, 1, "None", "None", 1, 0), (5, 2, "None", "None", 1, 1),
        (5, 1, "2023-01-01", "2024-01-01", 0, 0), (5, 3, "2022-01-01", "None", 1, 1),
    }


def test_team_strengths_balance_wins_and_chances(spark):
    played = [(1, 2, 1), (1, 2, 2), (2, 3, 2), (3, 4, 4), (1, 2, 1), (5, 6, 5), (7, 7, 7), (8, 9, None)]
    rows = [
        {"match_id": i, "team1_id": a, "team2_id": b, "winner_id": w, "status": "completed"} for i, (a, b, w) in enumerate(played)
    ]
    table = spark.createDataFrame(rows, schemas.schema("matches"))
    spark.range(1).observe(Observation("any"), F.count("*").alias("n")).collect()  # such a session can't be sent to tasks
    got = {r["team_id"]: r for r in analysis.team_strength(table).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6] and (got[2]["matches"], got[2]["wins"]) == (4, 2)
    for team, row in got.items():
        chances = sum(
            row["odds"] / (row["odds"] + got[b if a == team else a]["odds"]) for a, b, w in played[:6] if team in (a, b)
        )
        assert row["wins"] - chances == pytest.approx(math.log(row["odds"]), abs=1e-4)
    assert analysis.team_strength(table.limit(0)).count() == 0

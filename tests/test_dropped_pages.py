"""Dropped pages and records on made-up pages, one for each reason."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from arenaflow import schemas
from arenaflow.plans import rejects

SITE = "https://stats.example"
DAY = [dt.datetime(2026, 1, day) for day in range(1, 9)]


def test_every_dropped_page_and_record_has_a_reason(spark):
    def row(*cells):
        return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"

    event = "<a href='/events/{}/cup'>cup</a>"
    table = "<table class='stats-table'><tbody>{}</tbody></table>"
    captures = [
        # Loaded later than its older capture, which therefore doesn't count.
        ("/stats/players/events/5/ann", 1, table.format(row("old")), 200),
        (SITE + "/stats/players/events/5/ann", 2, table.format(row(1, 2) + row(event.format(7), 1, 2, 3, 4) + row(1, 2, 3, 4, 5)), 200),
        (SITE + "/stats/players/events/5/ann", 3, "<title>Just a moment</title>", 200),
        ("/ranking/teams/2026/january/5", 1, "<div class='ranked-team'><span class='position'>#1</span></div>", 200),
        ("/events/9/cup", 1, "<div class='placements'><div class='placement'><a href='/team/4/t'>t</a></div></div>", 200),
        ("/team/6/six", 1, "<div class='Squad-Member'><a href='/player/8/p'>p</a></div><div class='squad-member'>?</div>", 200),
        ("/player/8/p", 1, None, 200),
        ("/player/8/p", 2, "<p>busy</p>", 503),
        ("/about", 1, "<p>never holds records</p>", 200),
    ]
    rows = [(url, html, DAY[day], status) for url, day, html, status in captures]
    pages = spark.createDataFrame(rows + rows[1:2], schemas.TABLE_DDL["raw_pages"])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = sorted((r["url"].removeprefix(SITE), r["fetched_at"], r["kind"], r["ordinal"], r["reason"]) for r in rejects.rejected(spark, pages, out).collect())
    assert got == [
        ("/events/9/cup", DAY[1], "event", 0, "no_rows"),
        ("/events/9/cup", DAY[1], "event", 1, "no_place_or_prize"),
        ("/player/8/p", DAY[2], "player", 0, "unusable"),
        ("/ranking/teams/2026/january/5", DAY[1], "ranking", 0, "no_rows"),
        ("/ranking/teams/2026/january/5", DAY[1], "ranking", 1, "missing_rank_or_name"),
        ("/stats/players/events/5/ann", DAY[2], "player_events", 1, "too_few_cells"),
        ("/stats/players/events/5/ann", DAY[2], "player_events", 3, "missing_id"),
        ("/team/6/six", DAY[1], "team", 2, "missing_id"),
    ]
    written = spark.read.schema(schemas.TABLE_DDL["rejects"]).parquet(f"{out}/rejects.parquet").collect()
    assert len(written) == len(got) and all(json.loads(r["record_json"]) for r in written)

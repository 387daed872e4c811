"""Pages still to be captured, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from arenaflow import schemas
from arenaflow.plans import missing


def test_missing_pages(spark):
    site, day = "https://s.example", dt.datetime(2026, 1, 1)

    def table(name, *rows):
        return spark.createDataFrame(list(rows), schemas.schema(name))

    files = {
        "a/all_player_ids.json": {"5": "ann", "0": "nobody"}, "b/all_player_ids.json": {"5": "other"},
        "all_team_ids.json": {"8": "eight"}, "mapstats_ids.json": [{"mapstats_id": 3, "match_id": 1, "mapstats_url": "/stats/matches/mapstatsid/3/m"}],
        "state.json": {"players": ["6"], "team_stats": ["8"], "news": ["2012-01"]},
    }
    tables = {
        "checkpoints": table("checkpoints", *[{"path": p, "body": json.dumps(b), "modified_at": day} for p, b in files.items()]),
        "matches": table("matches", {"match_id": 1, "team1_id": 9}, {"match_id": 2, "source_url": "/matches/2/x"}),
        "map_results": table("map_results", {"match_id": 2, "map_number": 1}),
        "player_match_stats": table("player_match_stats", {"player_id": 5}, {"player_id": 6}, {"player_id": 7}),
        "players": table("players", {"player_id": 7}),
        "teams": table("teams", {"team_id": 8}),
        "tournaments": table("tournaments", {"event_id": 4, "source_url": ""}, {"event_id": 3, "source_url": "/events/3/cup"}),
    }
    shown = ["/stats/matches/mapstatsid/3/other?side=ct", "https://else.example/stats/players/5/x", "/events/3/y", "/news/top-20-players-of-2012"]
    captured = spark.createDataFrame([(u,) for u in shown], "url string")
    got = {(r["stage"], r["item_key"], r["url"].removeprefix(site)) for r in missing.missing_pages(tables, captured, "2012-09-04", site).collect()}
    stats = {("player_stats", str(i), f"/stats/players/{part}{i}/{slug}") for i, slug in ((5, "ann"), (6, "player-6"), (7, "player-7")) for part in ("", "events/", "maps/")}
    assert got == stats - {("player_stats", "5", "/stats/players/5/ann")} | {
        ("match_detail", "1", "/matches/1/match"),
        ("match_stats", "3", "/stats/matches/mapstatsid/3/m"), ("match_stats", "3", "/stats/matches/mapstatsid/3/m?side=t"),
        ("players", "5", "/player/5/ann"), ("teams", "9", "/team/9/team-9"),
        ("roster_history", "8", "/team/8/eight"), ("roster_history", "9", "/team/9/team-9"),
        ("team_stats", "9", "/stats/teams/9/team-9"), ("team_stats", "9", "/stats/teams/maps/9/team-9"),
        ("event_detail", "4", "/events/4/event"), ("rankings", "2012-09-03", "/ranking/teams/2012/september/3"),
    } | {("news", f"2012-{m:02}", f"/news/archive/2012/{n}") for m, n in enumerate(
        "february march april may june july august september".split(), 2)}

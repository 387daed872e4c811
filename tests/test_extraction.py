"""Extraction jobs on small pages built here, with the values each page should yield.

The pages are made up for the tests: invented teams, players and hosts, plus odd rows (repeated
and older captures, challenge pages, failed captures, ids of 0, unclosed tags, markup in scripts).
"""

from __future__ import annotations

import datetime as dt

import pytest

from arenaflow.operators import entity_pages as E
from arenaflow.operators.pages import routed_report

SITE = "https://arena-stats.example"
T0 = dt.datetime(2026, 1, 5, 12, 0, 0)
LATER = T0 + dt.timedelta(hours=3)
PAGE_DDL = "url string, html string, fetched_at timestamp, http_status int"


def pages(spark, rows):
    """A ``raw_pages`` DataFrame from (path, html, fetched_at, status) tuples."""
    return spark.createDataFrame(
        [(p if p.startswith("http") else SITE + p, h, t, s) for p, h, t, s in rows], PAGE_DDL
    )


def by_key(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict() for r in df.collect()}


RESULT_ROW = """
<div class="result-con" data-zonedgrouping-entry-unix="{ts}">
  <a href="/matches/{mid}/{slug}" class="a-reset">
   <div class="result"><table><tr>
    <td class="team-cell"><div class="line-align team1"><div class="team {w1}">{t1}</div>
      <a href="/team/{id1}/x"><img class="teamlogo" src="/img/{id1}.png"></a></div></td>
    <td class="result-score"><span class="score-won">{s1}</span> - <span class="score-lost">{s2}</span></td>
    <td class="team-cell"><div class="line-align team2"><a href="/team/{id2}/y"><img class="teamlogo" src="/img/{id2}.png"></a>
      <div class="team">{t2}</div></div></td>
    <td class="event"><span class="event-name">{event}</span><a href="/events/{eid}/cup">e</a></td>
    <td class="star-cell"><div class="map-text">{fmt}</div>{stars}{lan}</td>
   </tr></table></div>
  </a>
</div>"""


def result_row(mid, t1, t2, s1, s2, id1=11, id2=12, ts="", event="Invented Cup", eid=7, fmt="bo3", stars=0, lan=False):
    ts_attr = ts
    html = RESULT_ROW.format(
        mid=mid, slug=f"{t1.lower()}-vs-{t2.lower()}", ts=ts_attr, w1="", t1=t1, t2=t2, id1=id1, id2=id2,
        s1=s1, s2=s2, event=event, eid=eid, fmt=fmt, stars='<i class="fa fa-star"></i>' * stars,
        lan='<i class="fa fa-globe"></i>' if lan else "",
    )
    if not ts:
        html = html.replace(' data-zonedgrouping-entry-unix=""', "")
    return html


def results_page(*sections):
    body = "".join(
        f'<div class="results-sublist"><div class="standard-headline">Results for a day</div>'
        f'<span data-zonedgrouping-entry-unix="{ts}"></span>{"".join(rows)}</div>'
        for ts, rows in sections
    )
    return f'<html><head><title>Results</title><script>var x = "<div class=\'result-con\'>";</script></head><body><div class="results-holder">{body}</div></body></html>'


def schedule_page(*rows):
    return "<html><body><div class='upcomingMatches'>" + "".join(rows) + "</div></body></html>"


def upcoming(mid, t1, t2, cls="upcomingMatch", ts="1800000000000", stars=1):
    return (
        f'<div class="{cls}" data-zonedgrouping-entry-unix="{ts}"><a href="/matches/{mid}/m">'
        f'<div class="matchTeamName">{t1}</div><div class="matchTeamName">{t2}</div>'
        f'<div class="matchEventName">Made-up League</div><div class="matchMeta">bo3</div>'
        + '<i class="fa fa-star"></i>' * stars + "</a></div>"
    )


def match_page(maps):
    holders = "".join(maps)
    return (
        '<html><body><div class="teamsBox"><a href="/team/31/kilo">Kilo</a><a href="/team/31/kilo">K</a>'
        '<a href="/team/32/lima">Lima</a></div><div class="maps">' + holders + "</div>"
        '<div class="maps"><div class="mapholder"><div class="mapname">Ignored</div><div class="results"></div></div></div>'
        "</body></html>"
    )


def holder(name, scores=None, ct=None, t=None, link=None):
    if scores is None:
        return f'<div class="mapholder"><div class="mapname">{name}</div></div>'
    parts = [f'<div class="results-team-score">{s}</div>' for s in scores]
    parts += [f'<span class="ct">{s}</span>' for s in (ct or [])]
    parts += [f'<span class="t">{s}</span>' for s in (t or [])]
    if link:
        parts.append(f'<a href="{link}">stats</a>')
    inner = f'<div class="mapname">{name}</div>' if name else ""
    return f'<div class="mapholder">{inner}<div class="results">{"".join(parts)}</div></div>'


def scoreboard_page(rows, headers=("Player", "K (hs)", "A (f)", "D", "KAST", "K-D Diff", "ADR", "FK diff", "Rating")):
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows
    )
    return f'<html><body><table class="stats-table"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table></body></html>'


def test_extract_players(spark):
    html = (
        '<html><body><h1 class="playerNickname">vexo</h1><div class="playerRealname">Made Up Name</div>'
        '<img class="flag" src="/img/flags/se.gif" alt="Sweden"><span class="playerAge">24 years (14 March 2001)</span>'
        '<div class="playerTeam"><a href="/team/41/mike">Mike</a></div><span class="playerPosition">Rifler</span>'
        '<a href="https://twitter.com/vexo_madeup">t</a><a href="https://www.twitch.tv/vexo_madeup">tw</a>'
        '<img class="bodyshot-img" src="/img/p.png"><p>Some text <p>unclosed paragraph</body></html>'
    )
    retired = '<html><body><h1 class="playerNickname">oldie</h1><div class="bio">Retired in 2020.</div></body></html>'
    df = E.extract_players(pages(spark, [
        ("/player/601/vexo", html, T0, 200),
        ("/player/602/oldie", retired, T0, 200),
        ("/player/603/blocked", "<html><title>Attention Required!</title></html>", T0, 403),
    ]))
    got = by_key(df, "player_id")
    assert set(got) == {601, 602}
    p = got[601]
    assert (p["nickname"], p["real_name"], p["country"], p["country_code"]) == ("vexo", "Made Up Name", "Sweden", "SE")
    assert (p["age"], p["birth_date"], p["team_id"], p["team_name"], p["role"]) == (24, "14 March 2001", 41, "Mike", "Rifler")
    assert p["twitter"] == "https://twitter.com/vexo_madeup" and p["twitch"] == "https://www.twitch.tv/vexo_madeup"
    assert p["is_retired"] == 0 and got[602]["is_retired"] == 1
    assert p["source_url"] == f"{SITE}/player/601/vexo"


def test_extract_teams(spark):
    html = (
        '<html><body><h1 class="profile-team-name">November</h1><img class="flag" src="/f/dk.svg" title="Denmark">'
        '<img class="teamlogo" src="/logo/51.png"><div class="ranking-info"><span class="value">#7</span></div>'
        '<div class="points"><span class="value">512</span></div><div class="weeks-in-top30"><span class="value">44</span></div>'
        '<div class="average-age"><span class="value">23.4</span></div>'
        '<span class="coach-holder"><a href="/coach/77/coachy">coachy</a></span></body></html>'
    )
    gone = '<html><body><h1 class="profile-team-name">Oscar</h1><div class="team-disbanded">x</div></body></html>'
    got = by_key(E.extract_teams(pages(spark, [("/team/51/november", html, T0, 200), ("/team/52/oscar", gone, T0, 200)])), "team_id")
    n = got[51]
    assert (n["name"], n["country"], n["country_code"], n["logo_url"]) == ("November", "Denmark", "DK", "/logo/51.png")
    assert (n["world_ranking"], n["ranking_points"], n["weeks_in_top30"], n["avg_player_age"]) == (7, 512, 44, 23.4)
    assert (n["coach"], n["coach_id"], n["is_active"]) == ("coachy", 77, 1)
    assert got[52]["is_active"] == 0


def ranked(pos, name, tid, points, change=None, cls="change"):
    ch = "" if change is None else f'<div class="{cls}">{change}</div>'
    return (
        f'<div class="ranked-team"><span class="position">#{pos}</span><a class="name" href="/team/{tid}/t">{name}</a>'
        f'<span class="points">({points} points)</span>{ch}</div>'
    )


def test_extract_team_rankings(spark):
    html = "<html><body>" + "".join([
        ranked(1, "Papa", 61, 900, "+2"),
        ranked(2, "Quebec", 62, 800, "3", cls="change down"),
        ranked(3, "Romeo", 63, 700, ""),
        ranked(4, "Sierra", 64, 600, "-"),
        ranked(5, "Tango", 65, 500),
        '<div class="ranked-team"><span class="position"></span><a class="name" href="/team/66/u">Uniform</a></div>',
    ]) + "</body></html>"
    got = by_key(E.extract_team_rankings(pages(spark, [("/ranking/teams/2026/january/5", html, T0, 200)])), "rank")
    assert set(got) == {1, 2, 3, 4, 5}
    assert {r["snapshot_date"] for r in got.values()} == {"2026-01-05"}
    assert [got[i]["rank_change"] for i in range(1, 6)] == [2, -3, 0, None, None]
    assert (got[1]["team_id"], got[1]["team_name"], got[1]["points"]) == (61, "Papa", 900)


def test_infer_ranks_with_explicit_markers(spark):
    def p(pid, text=""):
        return f'<p>{text} <a href="/player/{pid}/x">x{pid}</a></p>'

    body = "".join([
        p(701, "#20"), p(702), p(701), p(703, "#5"), p(704), p(705, "#1"), p(706),
    ])
    html = f'<html><body><div class="article-body">{body}</div></body></html>'
    got = by_key(E.infer_ranks(pages(spark, [("/news/top-20-players-of-2025", html, T0, 200)])), "player_id")
    # 701 is #20, 702 would be 21 (dropped), 703 is #5, 704 follows at 6, 705 is #1, 706 follows at 2.
    assert {k: v["rank"] for k, v in got.items()} == {701: 20, 703: 5, 704: 6, 705: 1, 706: 2}
    assert {v["year"] for v in got.values()} == {2025}


def test_extract_news(spark):
    html = (
        '<html><body>'
        '<a class="newsline" href="/news/8001/some-story"><div class="newstext">A made-up story</div>'
        '<div class="date">2025-03-04</div></a>'
        '<div class="article"><a href="/news/8002-another">x</a><div class="title">Second</div>'
        '<span class="author">Writer</span><span class="category">CS</span>'
        '<a href="/team/0/none">t0</a><a href="/team/91/t">t</a><a href="/player/92/p">p</a></div>'
        '<div class="article"><div class="title">No link</div></div>'
        "</body></html>"
    )
    got = by_key(E.extract_news(pages(spark, [("/news/archive/2025/march", html, T0, 200)]), SITE), "news_id")
    assert set(got) == {8001, 8002}
    assert got[8001]["title"] == "A made-up story" and got[8001]["date"] == dt.date(2025, 3, 4)
    assert got[8001]["source_url"] == f"{SITE}/news/8001/some-story"
    s = got[8002]
    assert (s["title"], s["author"], s["category"]) == ("Second", "Writer", "CS")
    assert (s["related_team_id"], s["related_player_id"], s["related_event_id"]) == (91, 92, None)


def test_extract_listings_first_slug_wins(spark):
    def listing(rows):
        body = "".join(f'<tr><td><a href="/stats/players/{pid}/{slug}">{slug}</a></td></tr>' for pid, slug in rows)
        return f'<html><body><table class="stats-table"><tbody>{body}</tbody></table></body></html>'

    got = by_key(E.extract_listings(pages(spark, [
        ("/stats/players?startDate=all&offset=0", listing([(1001, "first"), (1002, "b"), (0, "zero")]), T0, 200),
        ("/stats/players?startDate=all&offset=50", listing([(1001, "second")]), LATER, 200),
    ])), "entity", "id")
    assert set(got) == {("player", 1001), ("player", 1002)}
    assert got[("player", 1001)]["slug"] == "first"


@pytest.mark.parametrize(
    "path,kind,key",
    [
        ("/results?offset=300", "results", "300"),
        ("/matches", "schedule", None),
        ("/matches/123/a-vs-b", "match", "123"),
        ("/stats/matches/mapstatsid/55/x?side=ct", "scoreboard", "55"),
        ("/stats/players/77/name", "player_stats", "77"),
        ("/stats/players/events/77/name", "player_events", "77"),
        ("/stats/players/maps/77/name", "player_maps", "77"),
        ("/stats/players?startDate=all&offset=50", "listing", "50"),
        ("/stats/teams?offset=0", "listing", "0"),
        ("/player/5/p", "player", "5"),
        ("/team/6/t", "team", "6"),
        ("/stats/teams/maps/6/t", "team_maps", "6"),
        ("/stats/teams/6/t", "team_stats", "6"),
        ("/events", "events_list", None),
        ("/events/archive?offset=50", "events_list", "50"),
        ("/events/900/cup", "event", "900"),
        ("/ranking/teams/2024/march/4", "ranking", "2024-03-04"),
        ("/news/top-20-players-of-2023", "top20", "2023"),
        ("/news/archive/2024/february", "news_archive", "2024-02"),
        ("/forum/thread", "other", None),
    ],
)
def test_route_kinds(spark, path, kind, key):
    row = routed_report(pages(spark, [(path, "<html></html>", T0, 200)])).first()
    assert (row["kind"], row["item_key"], row["usable"]) == (kind, key, 1)


def test_route_sets_aside_unusable(spark):
    df = routed_report(pages(spark, [
        ("/matches/1/a", None, T0, 200),
        ("/matches/2/a", "<html></html>", T0, 429),
        ("/matches/3/a", "<html></html>", T0, 404),
        ("/matches/4/a", "<html><head><title>Just a moment...</title></head></html>", T0, 200),
        ("/matches/5/a", "<html><head><title>Fine</title></head></html>", T0, 200),
    ]))
    assert {r["item_key"]: r["usable"] for r in df.collect()} == {"1": 0, "2": 0, "3": 0, "4": 0, "5": 1}


def test_extract_events_climbs_to_the_card(spark):
    cards = (
        '<div class="events-holder">'
        '<a class="small-event tier-one" href="/events/901/made-up-open">'
        '<div class="name">Made-up Open</div><span class="event-date">2025-02-01 - 2025-02-09</span>'
        '<span class="location">Online</span><img class="flag" src="/f/eu.png" alt="" title="Europe">'
        '<span class="prizepool">$250,000</span><span class="participants">16 teams</span></a>'
        '<div class="big-event"><div class="big-event-name">Invented Major</div>'
        '<a href="/events/902/invented-major">details</a><span class="event-date">2025-05-01</span>'
        '<span class="tier">S-Tier</span><img class="eventlogo" src="/logo/902.png"></div>'
        '<div class="plain"><div><a href="/events/904/inside">inside</a></div></div>'
        '<a class="small-event" href="/events/901/made-up-open">repeated card</a>'
        '</div>'
        '<div class="plain"><div><a href="/events/903/bare-link">Bare Link Cup</a></div></div>'
    )
    html = f"<html><body>{cards}</body></html>"
    got = by_key(E.extract_events(pages(spark, [("/events/archive?offset=0", html, T0, 200)]), SITE), "event_id")
    assert set(got) == {901, 902, 903, 904}
    a, b, c = got[901], got[902], got[903]
    assert (a["name"], a["date_start"], a["date_end"], a["location"], a["country"]) == (
        "Made-up Open", "2025-02-01", "2025-02-09", "Online", "Europe")
    assert (a["prize_pool"], a["prize_pool_usd"], a["num_teams"], a["tier"], a["is_completed"]) == (
        "$250,000", 250000, 16, "tier one", 1)
    assert a["source_url"] == f"{SITE}/events/901/made-up-open"
    assert (b["name"], b["date_start"], b["date_end"], b["tier"], b["logo_url"]) == (
        "Invented Major", "2025-05-01", None, "S-Tier", "/logo/902.png")
    # A link without a card of its own is still an event: it has its link text, and no details of others.
    assert c["name"] == "Bare Link Cup" and c["source_url"] == f"{SITE}/events/903/bare-link"
    assert (got[904]["name"], got[904]["date_start"], got[904]["prize_pool"]) == ("inside", None, None)


def test_extract_rosters(spark):
    from arenaflow.operators.roster import roster_union

    html = (
        '<html><body><div class="players">'
        '<div class="squad-member"><a href="/player/1101/ann">ann</a></div>'
        '<div class="squad-member coach"><a href="/player/1102/bob">bob</a></div>'
        '<div class="team-player"><a href="/player/1103/cy">cy</a><span class="position">Head Coach</span></div>'
        '<div class="squad-member">no link</div></div>'
        '<div class="standard-headline">Lineup history</div>'
        '<div class="changes">'
        '<div class="lineup-change"><a href="/player/1101/ann">ann</a><span class="date">2024-01-15</span><span class="date">present</span></div>'
        '<div class="lineup-change"><a href="/player/1104/dee">dee</a><span class="date">March 3, 2022</span><span class="date">2023-06-30</span></div>'
        '<div class="lineup-change"><a href="/player/1105/eve">eve</a> (coach)<span class="date">2021-01-01</span><span class="date">2021-12-31</span></div>'
        '</div></body></html>'
    )
    rows = roster_union(E.roster_rows(pages(spark, [("/team/1100/made-up", html, T0, 200)])))
    got = by_key(rows, "player_id", "date_joined")
    assert set(got) == {(1101, None), (1102, None), (1103, None), (1104, "2022-03-03"), (1105, "2021-01-01")}
    assert [got[(p, None)]["is_coach"] for p in (1101, 1102, 1103)] == [0, 1, 1]
    assert all(got[(p, None)]["is_active"] == 1 for p in (1101, 1102, 1103))
    dee, eve = got[(1104, "2022-03-03")], got[(1105, "2021-01-01")]
    assert (dee["date_left"], dee["is_active"], dee["is_coach"]) == ("2023-06-30", 0, 0)
    assert (eve["is_coach"], eve["team_id"]) == (1, 1100)


def test_player_rankings_from_table_or_prose(spark):
    table = (
        '<html><body><div class="article-body"><table>'
        '<tr><td>1</td><td><a href="/player/1201/one">one</a></td><td>1.31</td></tr>'
        '<tr><td>2</td><td><a href="/player/1202/two">two</a> <a href="/team/5/t">Team</a></td><td>1.22</td></tr>'
        '<tr><td>21</td><td><a href="/player/1203/out">out</a></td><td>1.00</td></tr>'
        '<tr><td>3</td><td>no player link</td></tr>'
        '</table><p>#5 <a href="/player/1299/prose">prose</a> is ignored when the table has rows</p></div></body></html>'
    )
    prose = '<html><body><div class="article-body"><p>#2 <a href="/player/1301/p">p</a></p></div></body></html>'
    got = by_key(E.extract_player_rankings(pages(spark, [
        ("/news/top-20-players-of-2024", table, T0, 200),
        ("/news/top-20-players-of-2023", prose, T0, 200),
    ])), "year", "rank")
    assert set(got) == {(2024, 1), (2024, 2), (2023, 2)}
    assert (got[(2024, 1)]["player_id"], got[(2024, 1)]["rating"]) == (1201, 1.31)
    assert (got[(2024, 2)]["player_id"], got[(2024, 2)]["rating"]) == (1202, 1.22)
    assert got[(2023, 2)]["player_id"] == 1301


def test_extract_team_stats(spark):
    def row(label, value):
        return f'<div class="stats-row"><span>{label}</span><span>{value}</span></div>'

    stated = "<html><body>" + "".join([
        row("Maps played", "1,200"), row("Wins", "700"), row("Losses", "480"), row("Draws", "20"),
        row("Win rate", "58.3%"), row("Rounds played", "30,000"), row("K/D Ratio", "1.07"), row("Rating 2.0", "1.03"),
    ]) + "</body></html>"
    derived = "<html><body>" + "".join([row("Maps", "8"), row("Wins", "3"), row("Win rate", "0%")]) + "</body></html>"
    got = by_key(E.extract_team_stats(pages(spark, [
        ("/stats/teams/1401/made-up", stated, T0, 200),
        ("/stats/teams/1402/other", derived, T0, 200),
    ])), "team_id")
    a, b = got[1401], got[1402]
    assert (a["period_from"], a["period_to"]) == ("all", T0.date())
    assert (a["maps_played"], a["wins"], a["losses"], a["draws"], a["win_rate"]) == (1200, 700, 480, 20, 58.3)
    assert (a["rounds_played"], a["kd_ratio"], a["rating"]) == (30000, 1.07, 1.03)
    assert (b["maps_played"], b["wins"], b["win_rate"]) == (8, 3, 37.5)  # stated 0 falls back to wins / maps


def _stats_table(headers, rows):
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f'<html><body><table class="stats-table"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table></body></html>'


def test_extract_player_events_and_maps(spark):
    events = _stats_table(
        ["Event", "Maps", "Rounds", "Rating", "K/D", "+/-", "HS%", "KAST", "ADR", "Kills", "Deaths", "Assists"],
        [['<a href="/events/901/made-up-open">Made-up Open</a>', "12", "300", "1.15", "1.20", "+40", "48.5%", "74.0%", "82.1", "240", "200", "55"],
         ["too", "few", "cells", "here"]],
    )
    maps = _stats_table(
        ["Map", "Maps", "Rating", "K/D", "HS", "KAST", "ADR", "Kills", "Deaths"],
        [["Foundry", "40", "1.08", "1.10", "50.0%", "71.5%", "79.9", "800", "727"]],
    )
    ev = by_key(E.extract_player_events(pages(spark, [("/stats/players/events/1501/someone", events, T0, 200)])), "player_id", "event_id")
    assert set(ev) == {(1501, 901)}
    e = ev[(1501, 901)]
    assert (e["event_name"], e["maps_played"], e["rounds_played"], e["rating_2"], e["kd_ratio"], e["kd_diff"]) == (
        "Made-up Open", 12, 300, 1.15, 1.20, 40)
    assert (e["hs_percent"], e["kast"], e["adr"], e["kills"], e["deaths"], e["assists"]) == (48.5, 74.0, 82.1, 240, 200, 55)
    mp = by_key(E.extract_player_maps(pages(spark, [("/stats/players/maps/1501/someone", maps, T0, 200)])), "player_id", "map_name")
    m = mp[(1501, "Foundry")]
    assert (m["maps_played"], m["rating_2"], m["kd_ratio"], m["hs_percent"], m["kast"], m["adr"], m["kills"], m["deaths"]) == (
        40, 1.08, 1.10, 50.0, 71.5, 79.9, 800, 727)

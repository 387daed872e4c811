"""Extraction jobs against a brute-force reading of the same captured pages.

The captured pages use a regular markup, so plain regular expressions over the text (scripts
removed) recover the same values; this checks the Spark jobs on the dirty pages of the test tables.
"""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest

from arenaflow.plans import extraction

CHALLENGE = re.compile("Just a moment|Attention Required")


def _path(url: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "", url or "")


def _latest_usable(folder: str, path_pattern: str) -> dict[str, tuple]:
    """Per page, its latest usable capture ``(fetched_at, html)``, keyed by its absolute URL.

    A site-relative capture and an absolute one of the same page are the same page.
    """
    rows = duckdb.connect().execute(
        f"SELECT url, html, fetched_at, http_status FROM read_parquet('{folder}/raw_pages.parquet')"
    ).fetchall()
    latest: dict[str, tuple] = {}
    for url, html, ts, status in rows:
        path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "", url or "")
        if not re.match(path_pattern, path):
            continue
        if html is None or status is None or status in (403, 429, 503) or not 200 <= status <= 299:
            continue
        title = re.search(r"(?is)<title[^>]*>(.*?)</title>", html)
        if title and CHALLENGE.search(title.group(1)):
            continue
        page = "https://arena-stats.example" + path
        if page not in latest or ts > latest[page][0]:
            latest[page] = (ts, re.sub(r"(?is)<script.*?</script>", "", html))
    return latest


def _results_by_regex(folder: str) -> Counter:
    best: dict[int, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/results/?(\?.*)?$").items():
        for i, chunk in enumerate(html.split('<div class="result-con"')[1:]):
            m = re.search(r'href="[^"]*/matches/(\d+)/', chunk)
            if not m or int(m.group(1)) <= 0:
                continue
            mid = int(m.group(1))
            teams = tuple(t.strip() or None for t in re.findall(r'<div class="team[^"]*">([^<]*)</div>', chunk)[:2])
            scores = tuple(int(s) for s in re.findall(r'<span class="score-[a-z]+">\s*(-?\d+)\s*</span>', chunk)[:2])
            stars = len(re.findall(r'<i class="[^"]*star[^"]*"', chunk))
            rank = (-ts.timestamp(), url, i)  # latest capture, then URL, then first row on the page
            if mid not in best or rank < best[mid][0]:
                best[mid] = (rank, (mid, teams, scores, stars))
    return Counter(v for _, v in best.values())


def _maps_by_regex(folder: str) -> Counter:
    best: dict[int, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/matches/[0-9]+([/?#].*)?$").items():
        mid = int(re.search(r"/matches/(\d+)", url).group(1))
        rank = (-ts.timestamp(), url)
        if mid in best and best[mid][0] <= rank:
            continue
        maps = html.split('<div class="maps"', 1)[1].split('<div class="maps"', 1)[0] if '<div class="maps"' in html else ""
        rows = []
        for number, holder in enumerate(maps.split('<div class="mapholder"')[1:], start=1):
            if '<div class="results"' not in holder:
                continue
            name = re.search(r'<div class="mapname">([^<]*)</div>', holder)
            scores = [int(s) for s in re.findall(r'<div class="results-team-score">\s*(\d+)\s*</div>', holder)]
            ct = [int(s) for s in re.findall(r'<span class="ct">\s*(\d+)\s*</span>', holder)]
            t = [int(s) for s in re.findall(r'<span class="t">\s*(\d+)\s*</span>', holder)]

            def pair(values):
                return tuple(values[:2]) if len(values) >= 2 else (None, None)

            rows.append((mid, number, (name.group(1).strip() if name else None) or "unknown", pair(scores), pair(ct), pair(t)))
        best[mid] = (rank, rows)
    return Counter(r for _, rows in best.values() for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["match_id"], (r["team1_name"], r["team2_name"]),
         tuple(x for x in (r["team1_score"], r["team2_score"]) if x is not None), r["stars"])
        for r in extraction.extract_results_job(spark, root).collect()
    )
    want = _results_by_regex(root)
    assert sum(want.values()) > 0 and got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_map_results_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["match_id"], r["map_number"], r["map_name"], (r["team1_score"], r["team2_score"]),
         (r["team1_ct_score"], r["team2_ct_score"]), (r["team1_t_score"], r["team2_t_score"]))
        for r in extraction.extract_map_results_job(spark, root).collect()
    )
    want = _maps_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]


def _rankings_by_regex(folder: str) -> Counter:
    best: dict[tuple, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/ranking/teams/").items():
        m = re.search(r"/ranking/teams/(\d{4})/([A-Za-z]+)/(\d{1,2})", url)
        if not m or m.group(2).lower() not in MONTHS:
            continue
        day = f"{m.group(1)}-{MONTHS.index(m.group(2).lower()) + 1:02d}-{int(m.group(3)):02d}"
        for i, chunk in enumerate(html.split('<div class="ranked-team')[1:]):
            pos = re.search(r'<span class="position">([^<]*)</span>', chunk)
            digits = re.sub(r"[^0-9-]", "", pos.group(1)) if pos else ""
            name = re.search(r'<a class="name"[^>]*>([^<]*)</a>', chunk)
            if not re.fullmatch(r"-?\d+", digits) or not name or not name.group(1).strip():
                continue
            points = re.search(r'<span class="points">([^<]*)</span>', chunk)
            change = re.search(r'<div class="(change[^"]*)">([^<]*)</div>', chunk)
            value = None
            if change is not None:
                text = change.group(2).strip()
                if text == "":
                    value = 0
                elif re.fullmatch(r"-?\d+", re.sub(r"[^0-9-]", "", text) or "x") and text != "-":
                    value = int(re.sub(r"[^0-9-]", "", text))
                    if value > 0 and "down" in change.group(1):
                        value = -value
            row = (day, int(digits), name.group(1).strip(), int(re.sub(r"[^0-9]", "", points.group(1))) if points else None, value)
            rank = (-ts.timestamp(), url, -i)  # latest capture, then the last row
            key = (day, int(digits))
            if key not in best or rank < best[key][0]:
                best[key] = (rank, row)
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_team_rankings_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["snapshot_date"], r["rank"], r["team_name"], r["points"], r["rank_change"])
        for r in extraction.extract_team_rankings_job(spark, root).collect()
    )
    want = _rankings_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


def _prose_ranks_by_regex(folder: str) -> Counter:
    best: dict[tuple, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/news/top-20-players-of-\d{4}").items():
        year = int(re.search(r"top-20-players-of-(\d{4})", url).group(1))
        body = html.split('<div class="article-body"', 1)[1] if '<div class="article-body"' in html else ""
        seen, pos, offset = set(), 0, 0
        for para in re.findall(r"<p>(.*?)</p>", body, flags=re.S):
            text = re.sub(r"<[^>]+>", "", para)
            marks = [int(n) for n in re.findall(r"#(\d+)", text) if 1 <= int(n) <= 20]
            for pid in re.findall(r'<a href="[^"]*/player/(\d+)/', para):
                if int(pid) in seen:
                    continue
                seen.add(int(pid))
                pos += 1
                if marks:
                    offset = marks[0] - pos
                rank = pos + offset
                if 1 <= rank <= 20:
                    key = (year, int(pid))
                    order = (-ts.timestamp(), url)
                    if key not in best or order < best[key][0]:
                        best[key] = (order, (year, int(pid), rank))
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_infer_ranks_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter((r["year"], r["player_id"], r["rank"]) for r in extraction.infer_ranks_job(spark, root).collect())
    want = _prose_ranks_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


def _num(text: str | None, kind=int):
    if text is None:
        return None
    m = re.match(r"\s*([-+]?\d+(?:\.\d+)?)", text)
    return kind(m.group(1)) if m else None


def _scoreboard_rows_by_regex(folder: str) -> Counter:
    out: Counter = Counter()
    for url, (_, html) in _latest_usable(folder, r"^/stats/matches/mapstatsid/\d+").items():
        side = re.search(r"[?&]side=([A-Za-z]+)", url)
        side = side.group(1).lower() if side and side.group(1).lower() in ("ct", "t") else "overall"
        for team_block, table in re.findall(r'<div class="stats-table-team">(.*?)</div>\s*<table[^>]*>(.*?)</table>', html, flags=re.S):
            team = re.sub(r"<[^>]+>", "", team_block).strip() or None
            for tr in re.findall(r"<tr>(.*?)</tr>", table.split("<tbody>", 1)[-1], flags=re.S):
                cells = [re.sub(r"<[^>]+>", "", c).strip() for c in re.findall(r"<td[^>]*>(.*?)</td>", tr, flags=re.S)]
                link = re.search(r'href="[^"]*/stats/players/(\d+)/', tr)
                if len(cells) < 5 or not link or int(link.group(1)) <= 0:
                    continue
                paren = lambda c: _num(re.search(r"\((\d+)\)", c).group(1)) if re.search(r"\((\d+)\)", c) else None
                out[(url, int(link.group(1)), team, _num(cells[1]), paren(cells[1]), _num(cells[2]), paren(cells[2]),
                     _num(cells[3]), _num(cells[4], float), _num(cells[5]), _num(cells[6], float), _num(cells[8], float), side)] += 1
    return out


def _players_by_regex(folder: str) -> Counter:
    best: dict[int, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/player/\d+").items():
        pid = int(re.search(r"/player/(\d+)", url).group(1))
        order = (-ts.timestamp(), url)
        if pid <= 0 or (pid in best and best[pid][0] <= order):
            continue

        def text(pattern):
            m = re.search(pattern, html, flags=re.S)
            return (re.sub(r"<[^>]+>", "", m.group(1)).strip() or None) if m else None

        flag = re.search(r'<img class="flag"([^>]*)>', html)
        attrs = dict(re.findall(r'(\w+)="([^"]*)"', flag.group(1))) if flag else {}
        code = re.search(r"/([A-Za-z]{2})\.(?:gif|png|svg)", attrs.get("src", ""))
        age_text = text(r'<span class="playerAge">(.*?)</span>') or ""
        age = re.search(r"(\d+)\s*years", age_text)
        born = re.search(r"\(([^)]*)\)", age_text)
        team = re.search(r'<div class="playerTeam"><a href="[^"]*/team/(\d+)/[^"]*">([^<]*)</a>', html)
        twitter = re.search(r'<a href="((?:https?:)?//(?:www\.)?(?:twitter|x)\.[^"]*)"', html)
        visible = re.sub(r"<[^>]+>", "", html).lower()
        retired = int(bool(re.search(r'class="[^"]*retired', html)) or "retired" in visible)
        best[pid] = (order, (
            pid, text(r'<h1 class="playerNickname">(.*?)</h1>'), text(r'<div class="playerRealname">(.*?)</div>'),
            attrs.get("alt") or attrs.get("title") or None, code.group(1).upper() if code else None,
            int(age.group(1)) if age else None, born.group(1).strip() if born else None,
            int(team.group(1)) if team else None, (team.group(2).strip() or None) if team else None,
            text(r'<span class="playerPosition">(.*?)</span>'), twitter.group(1) if twitter else None, retired,
        ))
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_players_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["player_id"], r["nickname"], r["real_name"], r["country"], r["country_code"], r["age"], r["birth_date"],
         r["team_id"], r["team_name"], r["role"], r["twitter"], r["is_retired"])
        for r in extraction.extract_players_job(spark, root).collect()
    )
    want = _players_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


def _news_by_regex(folder: str) -> Counter:
    best: dict[int, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/news/archive/\d{4}/[A-Za-z]+").items():
        for i, chunk in enumerate(re.split(r'(?=<a class="newsline")', html)[1:]):
            href = re.match(r'<a class="newsline" href="([^"]*)"', chunk)
            nid = re.search(r"/news/(\d+)[/-]", href.group(1)) if href else None
            if not nid:
                continue
            title = re.search(r'<div class="newstext">([^<]*)</div>', chunk)
            team = next((int(t) for t in re.findall(r'<a href="[^"]*/team/(\d+)/', chunk) if int(t) > 0), None)
            absolute = href.group(1) if "://" in href.group(1) else "https://arena-stats.example" + href.group(1)
            order = (-ts.timestamp(), url, i)  # latest capture, then the first row
            key = int(nid.group(1))
            if key not in best or order < best[key][0]:
                best[key] = (order, (key, (title.group(1).strip() or None) if title else None, absolute, team))
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_news_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["news_id"], r["title"], r["source_url"], r["related_team_id"])
        for r in extraction.extract_news_job(spark, root).collect()
    )
    want = _news_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


def _listings_by_regex(folder: str) -> Counter:
    best: dict[tuple, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/stats/(players|teams)/?\?").items():
        entity = "player" if "/stats/players" in url else "team"
        link = r"/player/|/stats/players/" if entity == "player" else r"/team/|/stats/teams/"
        body = html.split("<tbody>", 1)[1] if "<tbody>" in html else ""
        for i, tr in enumerate(re.findall(r"<tr>(.*?)</tr>", body, flags=re.S)):
            href = next((h for h in re.findall(r'<a href="([^"]*)"', tr) if re.search(link, h)), None)
            if href is None:
                continue
            parts = [p for p in href.split("?")[0].split("/") if p]
            if len(parts) < 2 or not parts[-2].isdigit() or int(parts[-2]) <= 0:
                continue
            order = (ts.timestamp(), url, i)  # earliest capture, then page order
            key = (entity, int(parts[-2]))
            if key not in best or order < best[key][0]:
                best[key] = (order, (entity, int(parts[-2]), parts[-1]))
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_listings_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter((r["entity"], r["id"], r["slug"]) for r in extraction.extract_listings_job(spark, root).collect())
    want = _listings_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


def _placements_by_regex(folder: str) -> Counter:
    best: dict[tuple, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/events/\d+/").items():
        eid = int(re.search(r"/events/(\d+)/", url).group(1))
        block = html.split('<div class="placements">', 1)[1] if '<div class="placements">' in html else ""
        for i, chunk in enumerate(block.split('<div class="placement">')[1:]):
            team = re.search(r'<a href="[^"]*/team/(\d+)/[^"]*">([^<]*)</a>', chunk)
            if not team or int(team.group(1)) <= 0:
                continue

            def text(cls):
                m = re.search(rf'<div class="{cls}">([^<]*)</div>', chunk)
                return (m.group(1).strip() or None) if m else None

            place = re.search(r"\d+", text("placement-text") or "")
            prize = text("prize")
            if place is None and prize is None:
                continue
            money = re.sub(r"\D", "", prize or "")
            order = (-ts.timestamp(), url, -i)  # latest capture, then the last row
            key = (eid, int(team.group(1)))
            if key not in best or order < best[key][0]:
                best[key] = (order, (eid, int(team.group(1)), team.group(2).strip() or None,
                                     int(place.group(0)) if place else None, prize, int(money) if money else None,
                                     text("qualifier")))
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_placements_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["event_id"], r["team_id"], r["team_name"], r["placement"], r["prize"], r["prize_usd"], r["qualified_via"])
        for r in extraction.extract_placements_job(spark, root).collect()
    )
    want = _placements_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


def _teams_by_regex(folder: str) -> Counter:
    best: dict[int, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/team/\d+").items():
        tid = int(re.search(r"/team/(\d+)", url).group(1))
        order = (-ts.timestamp(), url)
        if tid <= 0 or (tid in best and best[tid][0] <= order):
            continue

        def value(cls, kind=int):
            m = re.search(rf'<div class="{cls}"><span class="value">([^<]*)</span>', html)
            digits = re.sub(r"[^0-9.-]" if kind is float else r"[^0-9-]", "", m.group(1)) if m else ""
            try:
                return kind(digits)
            except ValueError:
                return None

        name = re.search(r'<h1 class="profile-team-name">([^<]*)</h1>', html)
        flag = re.search(r'<img class="flag"([^>]*)>', html)
        attrs = dict(re.findall(r'(\w+)="([^"]*)"', flag.group(1))) if flag else {}
        code = re.search(r"/([A-Za-z]{2})\.(?:gif|png|svg)", attrs.get("src", ""))
        logo = re.search(r'<img class="teamlogo" src="([^"]*)"', html)
        coach = re.search(r'<span class="coach-holder"><a href="[^"]*/(\d+)/[^"]*">([^<]*)</a>', html)
        visible = re.sub(r"<[^>]+>", "", html).lower()
        active = 0 if re.search(r'class="[^"]*disbanded', html) or "disbanded" in visible else 1
        best[tid] = (order, (
            tid, (name.group(1).strip() or None) if name else None, attrs.get("alt") or attrs.get("title") or None,
            code.group(1).upper() if code else None, logo.group(1) if logo else None, value("ranking-info"),
            value("points"), value("average-age", float), (coach.group(2).strip() or None) if coach else None,
            int(coach.group(1)) if coach else None, active,
        ))
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_teams_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["team_id"], r["name"], r["country"], r["country_code"], r["logo_url"], r["world_ranking"],
         r["ranking_points"], r["avg_player_age"], r["coach"], r["coach_id"], r["is_active"])
        for r in extraction.extract_teams_job(spark, root).collect()
    )
    want = _teams_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


def _int(text):
    kept = re.sub(r"[^0-9-]", "", text or "")
    return int(kept) if re.fullmatch(r"-?\d+", kept) else None


def _float(text):
    text = (text or "").strip()
    kept = ("-" if text.startswith("-") else "") + re.sub(r"[^0-9.]", "", text)
    try:
        return float(kept)
    except ValueError:
        return None


def _team_maps_by_regex(folder: str) -> Counter:
    aliases = {"map_name": (["map"], 0), "maps": (["maps", "times played"], 1), "wins": (["wins", "w"], 2),
               "losses": (["losses", "l"], 3), "rate": (["win rate", "win%"], 4), "ct": (["ct rounds won", "ct"], 5),
               "t": (["t rounds won", "t"], 6)}
    best: dict[tuple, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/stats/teams/maps/\d+").items():
        tid = int(re.search(r"/stats/teams/maps/(\d+)", url).group(1))
        table = re.search(r'<table class="stats-table">(.*?)</table>', html, flags=re.S)
        if tid <= 0 or not table:
            continue
        heads = [h.strip().lower() for h in re.findall(r"<th>([^<]*)</th>", table.group(1))]
        where = {k: next((heads.index(a) for a in names if a in heads), pos) for k, (names, pos) in aliases.items()}
        for i, tr in enumerate(re.findall(r"<tr>(.*?)</tr>", table.group(1).split("<tbody>", 1)[-1], flags=re.S)):
            cells = [c.strip() or None for c in re.findall(r"<td>([^<]*)</td>", tr)]
            if len(cells) < 4 or cells[where["map_name"]] is None:
                continue
            cell = {k: cells[j] if j < len(cells) else None for k, j in where.items()}
            maps, wins, rate = _int(cell["maps"]), _int(cell["wins"]), _float(cell["rate"])
            if (rate is None or rate == 0) and maps:
                rate = round(wins / maps * 100, 1) if wins is not None else None
            order = (-ts.timestamp(), url, -i)
            key = (tid, cell["map_name"])
            if key not in best or order < best[key][0]:
                best[key] = (order, (tid, cell["map_name"], maps, wins, _int(cell["losses"]), rate, _int(cell["ct"]), _int(cell["t"])))
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_team_maps_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["team_id"], r["map_name"], r["maps_played"], r["wins"], r["losses"], r["win_rate"], r["ct_rounds_won"], r["t_rounds_won"])
        for r in extraction.extract_team_maps_job(spark, root).collect()
    )
    want = _team_maps_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


CAREER = {  # metric: (aliases in priority order, parser)
    "maps_played": (["maps played", "maps"], _int), "rounds_played": (["rounds played", "rounds"], _int),
    "kills": (["kills"], _int), "deaths": (["deaths"], _int), "assists": (["assists"], _int),
    "rating_2": (["rating 2.0", "rating"], _float), "kd_ratio": (["k/d ratio", "k/d"], _float),
    "kd_diff": (["k-d diff.", "k-d diff"], _int), "hs_percent": (["headshot %", "hs%"], _float),
    "kast": (["kast"], _float), "adr": (["adr"], _float), "impact": (["impact"], _float),
    "opening_kills": (["opening kills", "first kills"], _int), "opening_deaths": (["opening deaths", "first deaths"], _int),
    "mvp_stars": (["mvp", "mvps"], _int), "rifle_kills": (["rifle kills"], _int), "sniper_kills": (["sniper kills"], _int),
}


def _career_by_regex(folder: str) -> Counter:
    best: dict[tuple, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/stats/players/\d+").items():
        pid = int(re.search(r"/stats/players/(\d+)", url).group(1))
        pairs = re.findall(r'<div class="stats-row"><span>([^<]*)</span><span>([^<]*)</span>', html)
        pairs += re.findall(r"<tr><td>([^<]*)</td><td>([^<]*)</td>", html)
        labels = {}
        for label, value in pairs:
            labels[label.strip().lower()] = value.strip() or None
        row = []
        for names, parse in CAREER.values():
            alias = next((a for a in names if a in labels), None)
            row.append(parse(labels[alias]) if alias is not None else None)
        key = (pid, ts.date())
        order = (-ts.timestamp(), url)
        if key not in best or order < best[key][0]:
            best[key] = (order, (pid, ts.date().isoformat(), *row))
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_career_agrees_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["player_id"], r["period_to"].isoformat(), *[r[m] for m in CAREER])
        for r in extraction.extract_player_career_job(spark, root).collect()
    )
    want = _career_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:2]}; unexpected {list((got - want).elements())[:2]}"


def _links_by_regex(folder: str) -> Counter:
    best: dict[int, tuple] = {}
    for url, (ts, html) in _latest_usable(folder, r"^/matches/[0-9]+([/?#].*)?$").items():
        mid = int(re.search(r"/matches/(\d+)", url).group(1))
        maps = html.split('<div class="maps"', 1)[1].split('<div class="maps"', 1)[0] if '<div class="maps"' in html else ""
        for number, holder in enumerate(maps.split('<div class="mapholder"')[1:], start=1):
            if '<div class="results"' not in holder:
                continue
            link = re.search(r'<a href="([^"]*/stats/matches/mapstatsid/(\d+)[^"]*)"', holder)
            if not link:
                continue
            name = re.search(r'<div class="mapname">([^<]*)</div>', holder)
            href = link.group(1) if "://" in link.group(1) else "https://arena-stats.example" + link.group(1)
            order = (-ts.timestamp(), url)
            key = int(link.group(2))
            if key not in best or order < best[key][0]:
                best[key] = (order, (key, mid, number, (name.group(1).strip() if name else None) or "unknown", href))
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scoreboard_links_agree_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["mapstats_id"], r["match_id"], r["map_number"], r["map_name"], r["mapstats_url"])
        for r in extraction.extract_scoreboard_links_job(spark, root).collect()
    )
    want = _links_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


def _schedule_by_regex(folder: str) -> Counter:
    captures = _latest_usable(folder, r"^/matches/?([?#].*)?$")
    if not captures:
        return Counter()
    # The schedule URL is captured many times: only its latest usable capture counts.
    _, html = max(captures.values(), key=lambda c: c[0])
    best: dict[int, tuple] = {}
    for i, (cls, chunk) in enumerate(re.findall(r'<div class="((?:upcomingMatch|liveMatch)[^"]*)"(.*?)</a></div>', html, flags=re.S)):
        link = re.search(r'<a href="[^"]*/matches/(\d+)/', chunk)
        if not link or int(link.group(1)) <= 0:
            continue
        live = cls.startswith("liveMatch") or "live" in cls.split()[1:]
        names = re.findall(r'<div class="matchTeamName">([^<]*)</div>', chunk)
        event = re.search(r'<div class="matchEventName">([^<]*)</div>', chunk)
        meta = re.search(r'<div class="matchMeta">([^<]*)</div>', chunk)
        ts = re.search(r'data-zonedgrouping-entry-unix="(\d+)"', chunk)
        row = (int(link.group(1)), int(ts.group(1)) if ts else None,
               (names[0].strip() or None) if len(names) > 0 else None, (names[1].strip() or None) if len(names) > 1 else None,
               (event.group(1).strip() or None) if event else None, (meta.group(1).strip() or None) if meta else None,
               len(re.findall(r'<i class="fa fa-star"', chunk)), 0, "live" if live else "upcoming")
        order = (0 if live else 1, i)  # live wins, then the first row
        if row[0] not in best or order < best[row[0]][0]:
            best[row[0]] = (order, row)
    return Counter(v for _, v in best.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_schedule_agrees_with_regex_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(
        (r["match_id"], r["timestamp"], r["team1_name"], r["team2_name"], r["event_name"], r["format"], r["stars"],
         r["lan"], r["status"])
        for r in extraction.extract_schedule_job(spark, root).collect()
    )
    want = _schedule_by_regex(root)
    assert sum(want.values()) > 0
    assert got == want, f"missing {list((want - got).elements())[:3]}; unexpected {list((got - want).elements())[:3]}"


def _roster_by_regex(folder: str) -> set:
    out = set()
    for url, (_, html) in _latest_usable(folder, r"^/team/\d+").items():
        tid = int(re.search(r"/team/(\d+)", url).group(1))
        for cls, inner in re.findall(r'<div class="((?:squad-member|team-player)[^"]*)">(.*?)</div>', html, flags=re.S):
            link = re.search(r'<a href="[^"]*/player/(\d+)/[^"]*">([^<]*)</a>', inner)
            if link:
                position = re.search(r'<(?:span|div) class="position">([^<]*)<', inner)
                coach = "coach" in cls.split() or (position is not None and "coach" in position.group(1).lower())
                out.add((tid, int(link.group(1)), link.group(2).strip(), int(coach), "current"))
        history = re.search(r'<div class="roster-history">(.*)', html, flags=re.S)
        for entry in re.split(r'(?=<div class="lineup-change">)', history.group(1))[1:] if history else []:
            link = re.search(r'<a href="[^"]*/player/(\d+)/[^"]*">([^<]*)</a>', entry)
            if link:
                coach = "coach" in re.sub(r"<[^>]+>", " ", entry.split("</div>", 1)[0]).lower()
                out.add((tid, int(link.group(1)), link.group(2).strip(), int(coach), "history"))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_roster_rows_agree_with_regex_reading(spark, request, folder):
    from arenaflow.operators import entity_pages as E
    from arenaflow.sources.tables import read_table

    root = request.getfixturevalue(folder)
    rows = E.roster_rows(read_table(spark, root, "raw_pages")).where("player_id IS NOT NULL")
    got = {(r["team_id"], r["player_id"], r["player_name"], r["is_coach"]) for r in rows.collect()}
    want = {k[:4] for k in _roster_by_regex(root)}
    assert want
    assert got == want, f"missing {sorted(want - got)[:3]}; unexpected {sorted(got - want)[:3]}"

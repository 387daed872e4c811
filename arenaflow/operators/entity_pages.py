"""Extraction jobs for listings, player and team pages, events, rankings and news archives."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.functions import dates as D
from arenaflow.functions import numbers as N
from arenaflow.functions import urls as U
from arenaflow.functions.text import blank_to_null, extract as rx, nullif_empty
from arenaflow.operators import dom
from arenaflow.operators import tables as T
from arenaflow.operators.choose import asc_time, desc_time, pick
from arenaflow.operators.extract import COUNT, STRING, STRINGS, Field, PageFunction, PageParts, RecordSpec, kept, unless
from arenaflow.operators.pages import extract_captures

# -- shared helpers ---------------------------------------------------------------------------------


def flag_country(alt: Column, title: Column) -> Column:
    return F.coalesce(blank_to_null(alt), blank_to_null(title))


def flag_code(src: Column) -> Column:
    """Upper-cased two letters before ``.gif``, ``.png`` or ``.svg`` in a flag image path."""
    return F.upper(rx(src, r"([A-Za-z]{2})\.(?:gif|png|svg)(?:[?#].*)?$"))


def first_number(text: Column) -> Column:
    """The first run of digits as an integer (``'5-8th'`` → 5, ``'Winner'`` → NULL)."""
    return rx(text, r"([0-9]+)").try_cast("bigint")


def digits(text: Column) -> Column:
    """All digits of a text as one integer (``'1,204 maps'`` → 1204); NULL without any."""
    return nullif_empty(F.regexp_replace(text, "[^0-9]", "")).try_cast("bigint")


def capture_date(ts: Column) -> Column:
    return D.date_of_epoch_seconds(F.unix_seconds(ts))


def _has_marker(page: dom.Node, word: str) -> int:
    for node in page.iter():
        cls = node.attrs.get("class")
        if cls and word in cls:
            return 1
    text = page.text() or ""
    return 1 if word in text.lower() else 0


# -- listings ---------------------------------------------------------------------------------------

LISTING = RecordSpec(
    rows="table.stats-table tbody tr",
    fields={
        "player_href": Field("a[href*='/player/'], a[href*='/stats/players/']", attr="href"),
        "team_href": Field("a[href*='/team/'], a[href*='/stats/teams/']", attr="href"),
    },
)


def listing_rows(pages: DataFrame) -> DataFrame:
    """Every row of the latest statistics listings, with the player or team it links."""
    raw = extract_captures(pages, ["listing"], LISTING)
    entity = F.when(U.site_path(F.col("url")).startswith("/stats/players"), "player").otherwise("team")
    href = F.when(entity == "player", F.col("player_href")).otherwise(F.col("team_href"))
    return raw.select(
        "url", "fetched_at", "ordinal", entity.alias("entity"), U.id_at(href).alias("id"), U.slug(href).alias("slug"),
    ).withColumn("reason", unless(F.col("id") > 0, "missing_id"))


def extract_listings(pages: DataFrame) -> DataFrame:
    """Player and team ids with slugs from statistics listings; the earliest capture's slug wins."""
    order = [asc_time(F.col("fetched_at")), F.col("url"), F.col("ordinal")]
    return pick(kept(listing_rows(pages)), ["entity", "id"], order).select("entity", "id", "slug")


# -- player profiles --------------------------------------------------------------------------------

_SOCIAL = {"twitter": r"^(?:https?:)?//(?:www\.)?(?:twitter|x)\.[^/]+", "twitch": r"^(?:https?:)?//(?:www\.)?twitch\.[^/]+"}


def _player_profile(page: dom.Node, url):
    flag = dom.select_one(page, "img.flag")
    team = dom.select_one(page, "div.playerTeam a")
    yield {
        "nickname": dom.text_of(dom.select_one(page, "h1.playerNickname")),
        "real_name": dom.text_of(dom.select_one(page, "div.playerRealname")),
        "flag_alt": dom.attr_of(flag, "alt"),
        "flag_title": dom.attr_of(flag, "title"),
        "flag_src": dom.attr_of(flag, "src"),
        "age_text": dom.text_of(dom.select_one(page, "span.playerAge")),
        "team_href": dom.attr_of(team, "href"),
        "team_name": dom.text_of(team),
        "role": dom.text_of(dom.select_one(page, "span.playerPosition")),
        "link_hrefs": [a.get("href") for a in dom.select(page, "a[href]")],
        "photo_url": dom.attr_of(dom.select_one(page, "img.bodyshot-img"), "src"),
        "retired": _has_marker(page, "retired"),
    }


PLAYER_PROFILE = PageFunction(
    _player_profile,
    {
        "nickname": STRING, "real_name": STRING, "flag_alt": STRING, "flag_title": STRING,
        "flag_src": STRING, "age_text": STRING, "team_href": STRING, "team_name": STRING,
        "role": STRING, "link_hrefs": STRINGS, "photo_url": STRING, "retired": COUNT,
    },
)


def _first_link(hrefs: Column, pattern: str) -> Column:
    return F.try_element_at(F.filter(hrefs, lambda h: h.rlike(pattern)), F.lit(1))


def player_rows(pages: DataFrame, latest: bool = True) -> DataFrame:
    """One typed row per player profile: of each page's latest capture, or of all captures."""
    raw = extract_captures(pages, ["player"], PLAYER_PROFILE, latest=latest)
    return raw.select(
        "url", "fetched_at", "ordinal",
        U.page_id(F.col("url")).alias("player_id"),
        "nickname", "real_name",
        flag_country(F.col("flag_alt"), F.col("flag_title")).alias("country"),
        flag_code(F.col("flag_src")).alias("country_code"),
        rx(F.col("age_text"), r"([0-9]+)\s*years").try_cast("bigint").alias("age"),
        rx(F.col("age_text"), r"\(([^)]*)\)").alias("birth_date"),
        U.id_at(F.col("team_href")).alias("team_id"),
        "team_name", "role",
        _first_link(F.col("link_hrefs"), _SOCIAL["twitter"]).alias("twitter"),
        _first_link(F.col("link_hrefs"), _SOCIAL["twitch"]).alias("twitch"),
        F.col("url").alias("source_url"),
        "photo_url",
        F.col("retired").alias("is_retired"),
    ).withColumn("reason", unless(F.col("player_id") > 0, "missing_id"))


def choose_players(records: DataFrame) -> DataFrame:
    """Per player id the latest capture's row."""
    chosen = pick(kept(records), ["player_id"], [desc_time(F.col("fetched_at")), F.col("url")])
    return chosen.select(
        "player_id", "nickname", "real_name", "country", "country_code", "age", "birth_date", "team_id",
        "team_name", "role", "twitter", "twitch", "source_url", "photo_url", "is_retired",
    )


def extract_players(pages: DataFrame) -> DataFrame:
    """Player rows from profile pages; per player id the latest capture wins."""
    return choose_players(player_rows(pages))


# -- team profiles ----------------------------------------------------------------------------------


def _team_profile(page: dom.Node, url):
    flag = dom.select_one(page, "img.flag")
    coach = dom.select_one(page, "span.coach-holder a")
    yield {
        "name": dom.text_of(dom.select_one(page, "h1.profile-team-name")),
        "flag_alt": dom.attr_of(flag, "alt"),
        "flag_title": dom.attr_of(flag, "title"),
        "flag_src": dom.attr_of(flag, "src"),
        "logo_url": dom.attr_of(dom.select_one(page, "img.teamlogo"), "src"),
        "ranking": dom.text_of(dom.select_one(page, "div.ranking-info span.value")),
        "points": dom.text_of(dom.select_one(page, "div.points span.value")),
        "weeks": dom.text_of(dom.select_one(page, "div.weeks-in-top30 span.value")),
        "avg_age": dom.text_of(dom.select_one(page, "div.average-age span.value")),
        "coach": dom.text_of(coach),
        "coach_href": dom.attr_of(coach, "href"),
        "disbanded": _has_marker(page, "disbanded"),
    }


TEAM_PROFILE = PageFunction(
    _team_profile,
    {
        "name": STRING, "flag_alt": STRING, "flag_title": STRING, "flag_src": STRING, "logo_url": STRING,
        "ranking": STRING, "points": STRING, "weeks": STRING, "avg_age": STRING, "coach": STRING,
        "coach_href": STRING, "disbanded": COUNT,
    },
)


def team_rows(profiles: DataFrame) -> DataFrame:
    """Typed rows of parsed team profiles."""
    return profiles.select(
        "url", "fetched_at", "ordinal",
        U.page_id(F.col("url")).alias("team_id"),
        "name",
        flag_country(F.col("flag_alt"), F.col("flag_title")).alias("country"),
        flag_code(F.col("flag_src")).alias("country_code"),
        "logo_url",
        N.parse_int(F.col("ranking")).alias("world_ranking"),
        N.parse_int(F.col("points")).alias("ranking_points"),
        N.parse_int(F.col("weeks")).alias("weeks_in_top30"),
        N.parse_float(F.col("avg_age")).alias("avg_player_age"),
        "coach",
        U.id_at(F.col("coach_href")).alias("coach_id"),
        F.col("url").alias("source_url"),
        F.when(F.col("disbanded") > 0, 0).otherwise(1).cast("bigint").alias("is_active"),
    ).withColumn("reason", unless(F.col("team_id") > 0, "missing_id"))


def choose_teams(records: DataFrame) -> DataFrame:
    """Per team id the latest capture's row."""
    chosen = pick(kept(records), ["team_id"], [desc_time(F.col("fetched_at")), F.col("url")])
    return chosen.select(
        "team_id", "name", "country", "country_code", "logo_url", "world_ranking", "ranking_points",
        "weeks_in_top30", "avg_player_age", "coach", "coach_id", "source_url", "is_active",
    )


def extract_teams(pages: DataFrame) -> DataFrame:
    """Team rows from profile pages; per team id the latest capture wins."""
    return choose_teams(team_rows(extract_captures(pages, ["team"], TEAM_PROFILE)))


# -- header tables (team maps, player events, player maps) -----------------------------------------


TEAM_MAP_COLUMNS = {
    "map_name": T.Col(("map",), 0),
    "maps_played": T.Col(("maps", "times played"), 1, kind="int"),
    "wins": T.Col(("wins", "w"), 2, kind="int"),
    "losses": T.Col(("losses", "l"), 3, kind="int"),
    "win_rate": T.Col(("win rate", "win%"), 4, kind="percent"),
    "ct_rounds_won": T.Col(("ct rounds won", "ct"), 5, kind="int"),
    "t_rounds_won": T.Col(("t rounds won", "t"), 6, kind="int"),
}

PLAYER_EVENT_COLUMNS = {
    "maps_played": T.Col(("maps",), 1, kind="int"),
    "rounds_played": T.Col(("rounds",), 2, kind="int"),
    "rating_2": T.Col(("rating",), 3, kind="float"),
    "kd_ratio": T.Col(("k/d",), 4, kind="float"),
    "kd_diff": T.Col(("+/-", "k-d", "diff"), 5, kind="int"),
    "hs_percent": T.Col(("hs", "headshot", "headshots"), 6, kind="percent"),
    "kast": T.Col(("kast",), 7, kind="percent"),
    "adr": T.Col(("adr",), 8, kind="float"),
    "kills": T.Col(("kills", "k"), 9, kind="int"),
    "deaths": T.Col(("deaths", "d"), 10, kind="int"),
    "assists": T.Col(("assists", "a"), 11, kind="int"),
}

PLAYER_MAP_COLUMNS = {
    "map_name": T.Col(("map",), 0),
    "maps_played": T.Col(("maps",), 1, kind="int"),
    "rating_2": T.Col(("rating",), 2, kind="float"),
    "kd_ratio": T.Col(("k/d",), 3, kind="float"),
    "hs_percent": T.Col(("hs", "headshot", "headshots"), 4, kind="percent"),
    "kast": T.Col(("kast",), 5, kind="percent"),
    "adr": T.Col(("adr",), 6, kind="float"),
    "kills": T.Col(("kills", "k"), 7, kind="int"),
    "deaths": T.Col(("deaths", "d"), 8, kind="int"),
}


def header_table_rows(pages: DataFrame, kinds: list[str], columns: dict[str, T.Col], owner: str, min_cells: int) -> DataFrame:
    """Typed rows of the first statistics table on each page; ``owner`` names the column for the page's id."""
    raw = extract_captures(pages, kinds, T.header_table(columns, first=True))
    return raw.select(
        "url", "fetched_at", "ordinal", U.page_id(F.col("url")).alias(owner),
        U.id_at(F.col("event_href")).alias("event_id"), "event_name", *T.typed(columns),
        unless(F.col("n_cells") >= min_cells, "too_few_cells").alias("reason"),
    )


def _last_rows(records: DataFrame, owner: str, item: str, columns: dict[str, T.Col]) -> DataFrame:
    """Per page id and item the last row of the latest capture."""
    order = [desc_time(F.col("fetched_at")), F.col("url"), -F.col("ordinal")]
    names = ["event_name"] if item == "event_id" else []
    return pick(kept(records).where(F.col(owner) > 0), [owner, item], order).select(
        owner, item, *names, *[c for c in columns if c != item]
    )


def team_map_rows(pages: DataFrame) -> DataFrame:
    return header_table_rows(pages, ["team_maps"], TEAM_MAP_COLUMNS, "team_id", 4)


def choose_team_maps(records: DataFrame) -> DataFrame:
    rate = N.win_rate(F.col("win_rate"), F.col("wins"), F.col("maps_played"))
    return _last_rows(records.withColumn("win_rate", rate), "team_id", "map_name", TEAM_MAP_COLUMNS)


def extract_team_maps(pages: DataFrame) -> DataFrame:
    return choose_team_maps(team_map_rows(pages))


def player_event_rows(pages: DataFrame) -> DataFrame:
    rows = header_table_rows(pages, ["player_events"], PLAYER_EVENT_COLUMNS, "player_id", 5)
    return rows.withColumn("reason", F.coalesce("reason", unless(F.col("event_id") > 0, "missing_id")))


def choose_player_events(records: DataFrame) -> DataFrame:
    return _last_rows(records, "player_id", "event_id", PLAYER_EVENT_COLUMNS)


def extract_player_events(pages: DataFrame) -> DataFrame:
    return choose_player_events(player_event_rows(pages))


CLAIMED = {"maps": T.Col(("maps",), 1, exact=True)}


def claimed_maps(pages: DataFrame) -> DataFrame:
    """Maps per player and event as each player's latest event statistics page claims them; an event's last row counts."""
    raw = extract_captures(pages, ["player_events"], T.header_table(CLAIMED, first=True), page=[F.col("item_key")])
    rows = raw.where(F.col("n_cells") >= 5).select(
        F.col("item_key").try_cast("bigint").alias("player_id"),
        U.id_by_regex(F.col("event_href"), r"/events/([0-9]+)").alias("event_id"),
        "event_name",
        digits(F.col("maps")).alias("claimed_maps"),
        "ordinal", "url",
    ).where(F.col("event_id") > 0)
    return pick(rows, ["player_id", "event_id"], [-F.col("ordinal"), F.col("url")]).drop("ordinal", "url")


def player_map_rows(pages: DataFrame) -> DataFrame:
    return header_table_rows(pages, ["player_maps"], PLAYER_MAP_COLUMNS, "player_id", 4)


def choose_player_maps(records: DataFrame) -> DataFrame:
    return _last_rows(records.where(F.col("map_name").isNotNull()), "player_id", "map_name", PLAYER_MAP_COLUMNS)


def extract_player_maps(pages: DataFrame) -> DataFrame:
    return choose_player_maps(player_map_rows(pages))


# -- label / value overview pages -------------------------------------------------------------------


# Statistics of the overview pages by their labels.
CAREER_METRICS = {
    "maps_played": T.Col(("maps played", "maps"), kind="int"),
    "rounds_played": T.Col(("rounds played", "rounds"), kind="int"),
    "kills": T.Col(("kills",), kind="int"),
    "deaths": T.Col(("deaths",), kind="int"),
    "assists": T.Col(("assists",), kind="int"),
    "rating_2": T.Col(("rating 2.0", "rating"), kind="float"),
    "kd_ratio": T.Col(("k/d ratio", "k/d"), kind="float"),
    "kd_diff": T.Col(("k-d diff.", "k-d diff"), kind="int"),
    "hs_percent": T.Col(("headshot %", "hs%"), kind="percent"),
    "headshots": T.Col(("headshots",), kind="int"),
    "kast": T.Col(("kast",), kind="percent"),
    "adr": T.Col(("adr", "average damage per round"), kind="float"),
    "impact": T.Col(("impact",), kind="float"),
    "opening_kills": T.Col(("opening kills", "first kills"), kind="int"),
    "opening_deaths": T.Col(("opening deaths", "first deaths"), kind="int"),
    "mvp_stars": T.Col(("mvp", "mvps"), kind="int"),
    "rifle_kills": T.Col(("rifle kills",), kind="int"),
    "sniper_kills": T.Col(("sniper kills",), kind="int"),
}

TEAM_METRICS = {
    "maps_played": T.Col(("maps played", "maps"), kind="int"),
    "wins": T.Col(("wins",), kind="int"),
    "losses": T.Col(("losses",), kind="int"),
    "draws": T.Col(("draws",), kind="int"),
    "win_rate": T.Col(("win rate",), kind="percent"),
    "rounds_played": T.Col(("rounds played", "rounds"), kind="int"),
    "rounds_won": T.Col(("rounds won",), kind="int"),
    "rounds_lost": T.Col(("rounds lost",), kind="int"),
    "kd_ratio": T.Col(("k/d ratio", "k/d"), kind="float"),
    "rating": T.Col(("rating 2.0", "rating"), kind="float"),
}


def overview_rows(pages: DataFrame, kind: str, metrics: dict[str, T.Col], owner: str) -> DataFrame:
    """One typed row per overview page; ``owner`` names the column for the page's id."""
    raw = extract_captures(pages, [kind], T.label_values(metrics))
    return raw.select(
        "url", "fetched_at", "ordinal", U.page_id(F.col("url")).alias(owner),
        capture_date(F.col("fetched_at")).alias("period_to"), *T.typed(metrics),
    ).withColumn("reason", unless(F.col(owner) > 0, "missing_id"))


def _overview(records: DataFrame, owner: str, metrics: dict[str, T.Col]) -> DataFrame:
    """One row per page id and capture date (``period_from = 'all'``)."""
    chosen = pick(kept(records), [owner, "period_to"], [desc_time(F.col("fetched_at")), F.col("url")])
    return chosen.select(owner, F.lit("all").alias("period_from"), "period_to", *metrics)


def player_career_rows(pages: DataFrame) -> DataFrame:
    return overview_rows(pages, "player_stats", CAREER_METRICS, "player_id")


def choose_player_career(records: DataFrame) -> DataFrame:
    return _overview(records, "player_id", CAREER_METRICS)


def extract_player_career(pages: DataFrame) -> DataFrame:
    """One career row per player and capture date."""
    return choose_player_career(player_career_rows(pages))


def team_stats_rows(pages: DataFrame) -> DataFrame:
    return overview_rows(pages, "team_stats", TEAM_METRICS, "team_id")


def choose_team_stats(records: DataFrame) -> DataFrame:
    rate = N.win_rate(F.col("win_rate"), F.col("wins"), F.col("maps_played"))
    return _overview(records.withColumn("win_rate", rate), "team_id", TEAM_METRICS)


def extract_team_stats(pages: DataFrame) -> DataFrame:
    """One overall statistics row per team and capture date."""
    return choose_team_stats(team_stats_rows(pages))


# -- rosters ----------------------------------------------------------------------------------------


_PLAYER = "a[href*='/player/']"

# Members of the current squad, and entries of the lineup history wherever the page keeps it.
ROSTER = PageParts({
    "current": RecordSpec(
        rows="div.squad-member, div.team-player",
        fields={
            "player_href": Field(_PLAYER, attr="href"),
            "player_name": Field(_PLAYER),
            "classes": Field(None, attr="class"),
            "roles": Field("span.position, div.position", many=True),
        },
    ),
    "history": RecordSpec(
        rows="div.lineup-change, tr.roster-change, div.change-row",
        sections="div.roster-history, div.lineups-container, div.team-roster-history",
        fields={
            "player_href": Field(_PLAYER, attr="href"),
            "player_name": Field(_PLAYER),
            "dates": Field("span.date, td.date, div.date", many=True),
            "entry": Field(None),
            "history": Field(None, attr="class", scope="section"),
            "headings": Field("div.standard-headline, h2", many=True, scope="page"),
        },
    ),
})


def _listed_change(part: Column) -> Column:
    """Whether a history entry counts: it lies in a history section, or the page has a lineup heading instead."""
    titled = F.exists(F.coalesce("headings", F.array().cast("array<string>")), lambda h: F.lower(h).rlike("lineup|roster"))
    return (part == "current") | F.col("history").isNotNull() | F.coalesce(titled, F.lit(False))


def _coaches(part: Column) -> Column:
    """Members by class or role; history entries by any mention in their text."""
    role = F.array_join(F.coalesce("roles", F.array().cast("array<string>")), " ")
    member = F.array_contains(F.split(F.lower(F.coalesce("classes", F.lit(""))), r"\s+"), "coach") | F.lower(role).contains("coach")
    return F.when(part == "current", member).otherwise(F.lower(F.coalesce("entry", F.lit(""))).contains("coach"))


def roster_rows(pages: DataFrame) -> DataFrame:
    """Current members and past stints from team pages, typed (dates as ISO text)."""
    raw = extract_captures(pages, ["team"], ROSTER)
    raw = raw.where(F.col("player_href").isNotNull() & _listed_change(F.col("part")))
    joined = D.free_text_date(F.get(F.col("dates"), 0))
    left = D.free_text_date(F.get(F.col("dates"), 1))
    current = F.col("part") == "current"
    return raw.select(
        "url", "fetched_at", "ordinal",
        U.page_id(F.col("url")).alias("team_id"),
        U.id_at(F.col("player_href")).alias("player_id"),
        F.coalesce(F.col("player_name"), F.lit("")).alias("player_name"),
        F.when(~current, F.date_format(joined, "yyyy-MM-dd")).alias("date_joined"),
        F.when(~current, F.date_format(left, "yyyy-MM-dd")).alias("date_left"),
        F.when(current | left.isNull(), 1).otherwise(0).cast("bigint").alias("is_active"),
        _coaches(F.col("part")).cast("bigint").alias("is_coach"),
    ).where(F.col("team_id") > 0)


_STINTS = "div.lineup-change, tr.roster-change, div.change-row"
_LINEUPS = "div.roster-history, div.lineups-container, div.team-roster-history"


def _lineup_history(page: dom.Node) -> dom.Node | None:
    """The first history container, else the element that follows the first heading on lineups or rosters."""
    container = dom.select_one(page, _LINEUPS)
    if container is not None:
        return container
    for heading in dom.select(page, "div.standard-headline, h2"):
        if any(word in (heading.text() or "").lower() for word in ("lineup", "roster")):
            after = heading.parent.element_children()
            return next(iter(after[after.index(heading) + 1 :]), None)
    return None


def _memberships(page: dom.Node, url):
    """Squad members and the entries of one lineup history, in page order, with the texts that tell dates and roles."""
    place = {}
    for node in page.iter():
        place[id(node)] = len(place)
        node.classes = [name.lower() for name in node.classes]
    members = [(1, n) for n in dom.select(page, "div.squad-member, div.team-player")]
    stints = [(0, n) for n in dom.select(_lineup_history(page), _STINTS)]
    for member, entry in sorted(members + stints, key=lambda found: place[id(found[1])]):
        player = dom.select_one(entry, "a[href*='/player/' i]")
        yield {
            "member": member,
            "player_href": dom.attr_of(player, "href"),
            "player_name": dom.text_of(player),
            "classes": entry.get("class"),
            "roles": [n.text() for n in dom.select(entry, "span.position, div.position")],
            "dates": [n.text() for n in dom.select(entry, "span.date, td.date, div.date")],
            "entry": entry.text(),
        }


MEMBERSHIPS = PageFunction(
    _memberships,
    {
        "member": COUNT, "player_href": STRING, "player_name": STRING, "classes": STRING, "roles": STRINGS,
        "dates": STRINGS, "entry": STRING,
    },
)
# Everything that team pages tell, from one parse.
TEAM_PAGE = PageParts({"profile": TEAM_PROFILE, "roster": MEMBERSHIPS})


def memberships(pages: DataFrame) -> DataFrame:
    """Members and stints of each team's latest page, typed; ``player_id`` is NULL where an entry links no player."""
    return membership_rows(extract_captures(pages, ["team"], MEMBERSHIPS, page=[F.col("item_key")]))


def membership_rows(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed rows of parsed memberships, with the columns to ``keep``."""
    member, left = F.col("member") == 1, F.get("dates", 1)
    joined_on, left_on = D.free_text_date(F.get("dates", 0)), D.free_text_date(left)
    left_on = F.when(~F.coalesce(F.lower(left).contains("present"), F.lit(False)), left_on)
    listed = F.array_contains(F.split(F.lower("classes"), r"\s+"), "coach")
    role = F.lower(F.array_join("roles", " ")).contains("coach")
    coach = F.when(member, F.coalesce(listed, F.lit(False)) | role).otherwise(F.lower("entry").contains("coach"))
    player = U.id_by_regex(F.col("player_href"), r"(?i)/player/([0-9]+)")
    return raw.select(
        "url", "fetched_at", "ordinal", "member",
        F.col("item_key").try_cast("bigint").alias("team_id"),
        F.when(player > 0, player).alias("player_id"),
        F.coalesce("player_name", F.lit("")).alias("player_name"),
        F.when(~member, joined_on).alias("date_joined"),
        F.when(~member, left_on).alias("date_left"),
        F.when(member | left_on.isNull(), 1).otherwise(0).cast("bigint").alias("is_active"),
        F.coalesce(coach, F.lit(False)).cast("bigint").alias("is_coach"), *keep,
    ).withColumn("reason", unless(F.col("player_id").isNotNull(), "missing_id"))


def roster_of(rows: DataFrame) -> DataFrame:
    """One roster history per team: its members, and the stints that don't merely repeat a current membership."""
    keys = ["team_id", "player_id", "date_joined", "date_left", "is_coach"]
    keyed = kept(rows)
    current = keyed.where(F.col("member") == 1).select("team_id", "player_id").distinct()
    repeated = (F.col("member") == 0) & (F.col("is_active") == 1)
    stints = keyed.where(~repeated).unionByName(keyed.where(repeated).join(current, ["team_id", "player_id"], "left_anti"))
    return pick(stints, keys, [-F.col("ordinal"), F.col("url")]).select(
        "team_id", "player_id", "player_name", "date_joined", "date_left", "is_active", "is_coach"
    )


# -- events -----------------------------------------------------------------------------------------


def _of_card(selector: str, **how) -> Field:
    return Field(selector, scope="section", **how)


# Every link to an event, and what the innermost event element around it says (or the link, if it is one itself).
EVENT_LINKS = RecordSpec(
    rows="a[href*='/events/']",
    sections="[class*='event']",
    fields={
        "event_href": Field(None, attr="href"),
        "link_text": Field(None),
        "card_links": _of_card("a[href*='/events/']", attr="href", many=True),
        "card_class": Field(None, attr="class", scope="section"),
        "title": _of_card("div.big-event-name, span.event-name, td.event-name-col"),
        "short_title": _of_card("span.name, div.name"),
        "date_text": _of_card("span.event-date, div.eventdate, td.col-date"),
        "location": _of_card("span.location, div.location, td.location"),
        "flag_alt": _of_card("img.flag", attr="alt"),
        "flag_title": _of_card("img.flag", attr="title"),
        "prize_pool": _of_card("span.prizepool, div.prize-pool, td.prizepool"),
        "participants": _of_card("span.participants, div.num-teams"),
        "event_type": _of_card("span.event-type, div.event-type"),
        "tier_text": _of_card("span.tier, div.eventTier"),
        "logo_url": _of_card("img.eventlogo, img.event-logo", attr="src"),
    },
)


def event_cards(pages: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """Every event card of the listings with its capture (archive pages list completed events)."""
    raw = extract_captures(pages, ["events_list"], EVENT_LINKS).where(F.col("event_href").rlike("/events/[0-9]+/"))
    # An element that links several events is a list, not a card; its texts belong to none of them.
    shared = F.size(F.array_distinct(F.coalesce("card_links", F.array().cast("array<string>")))) > 1
    details = [c for c in EVENT_LINKS.fields if c not in ("event_href", "link_text", "card_links")]
    raw = raw.withColumns({c: F.when(~shared, F.col(c)) for c in details})
    tier_class = F.regexp_extract(F.col("card_class"), r"(?i)(?:^|\s)(\S*tier\S*)", 1)
    iso = F.regexp_extract_all(F.col("date_text"), F.lit(r"([0-9]{4}-[0-9]{2}-[0-9]{2})"), 1)
    return raw.select(
        "url", "fetched_at", "ordinal",
        U.id_at(F.col("event_href")).alias("event_id"),
        F.coalesce("title", "short_title", "link_text").alias("name"),
        F.get(iso, 0).alias("date_start"),
        F.get(iso, 1).alias("date_end"),
        "location",
        flag_country(F.col("flag_alt"), F.col("flag_title")).alias("country"),
        "prize_pool",
        N.parse_money(F.col("prize_pool")).alias("prize_pool_usd"),
        N.parse_int(F.col("participants")).alias("num_teams"),
        "event_type",
        F.coalesce("tier_text", blank_to_null(F.translate(tier_class, "-", " "))).alias("tier"),
        U.absolute(F.col("event_href"), base).alias("source_url"),
        "logo_url",
        F.when(U.site_path(F.col("url")).startswith("/events/archive"), 1).otherwise(0).cast("bigint").alias("is_completed"),
    ).where(F.col("event_id") > 0)


def extract_events(pages: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """One tournament row per event, from its latest capture."""
    order = [desc_time(F.col("fetched_at")), F.col("url"), F.col("ordinal")]
    return pick(event_cards(pages, base), ["event_id"], order).drop("url", "fetched_at", "ordinal")


# Links of event listings with the innermost element around each (or the link itself) whose class names an event.
EVENT_CARDS = RecordSpec(
    rows="a[href*='/events/']",
    sections="[class*='event' i]",
    fields={
        "own_href": Field(None, attr="href"),
        "own_text": Field(None),
        "card_class": Field(None, attr="class", scope="section"),
        "hrefs": _of_card("a[href*='/events/']", attr="href", many=True),
        "link_texts": _of_card("a[href*='/events/']", many=True),
        "title": _of_card(".big-event-name"),
        "short_title": _of_card(".name"),
        "date_text": _of_card("span.event-date"),
        "location": _of_card("span.location"),
        "flag_alt": _of_card("img.flag", attr="alt"),
        "flag_title": _of_card("img.flag", attr="title"),
        "prize_pool": _of_card("span.prizepool"),
        "participants": _of_card("span.participants"),
        "event_type": _of_card("span.event-type"),
        "tier_text": _of_card("span.tier"),
        "logo_url": _of_card("img.eventlogo", attr="src"),
    },
)


def event_updates(pages: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """One card per event to merge into ``tournaments``: its first completed card, else its latest one.

    All captures count, since a listing seen earlier may hold the first completed card of an event.
    """
    return first_completed_or_latest(kept(event_rows(pages, base)))


def event_rows(pages: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """The card of every link to an event, on all captures of event listings.

    A card is named by its first link to an event; it may be that link itself. ``fetched_at``, ``url`` and
    ``ordinal`` tell where it was found.
    """
    raw = extract_captures(pages, ["events_list"], EVENT_CARDS, latest=False)
    inner = F.arrays_zip("hrefs", "link_texts")
    own = F.array(F.struct(F.col("own_href").alias("hrefs"), F.col("own_text").alias("link_texts")))
    links = F.filter(F.concat(inner, own), lambda link: link["hrefs"].rlike("/events/[0-9]+/"))
    tier_class = F.regexp_extract("card_class", r"(?i)(?:^|\s)(\S*tier\S*)", 1)
    iso = F.regexp_extract_all("date_text", F.lit(r"([0-9]{4}-[0-9]{2}-[0-9]{2})"), 1)
    return raw.withColumn("link", F.get(links, 0)).select(
        "url", "fetched_at", "ordinal", unless(F.col("card_class").isNotNull(), "no_card").alias("reason"),
        U.id_by_regex(F.col("link.hrefs"), r"/events/([0-9]+)/").alias("event_id"),
        F.coalesce("title", "short_title", "link.link_texts").alias("name"),
        F.get(iso, 0).alias("date_start"),
        F.get(iso, 1).alias("date_end"),
        "location",
        flag_country(F.col("flag_alt"), F.col("flag_title")).alias("country"),
        "prize_pool",
        digits(F.col("participants")).alias("num_teams"),
        "event_type",
        F.coalesce("tier_text", blank_to_null(F.translate(tier_class, "-", " "))).alias("tier"),
        U.absolute(F.col("link.hrefs"), base).alias("source_url"),
        blank_to_null(F.col("logo_url")).alias("logo_url"),
        F.when(U.site_path(F.col("url")).startswith("/events/archive"), 1).otherwise(0).cast("bigint").alias("is_completed"),
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("scraped_at"),
    ).withColumn("reason", F.coalesce("reason", unless(F.col("event_id").isNotNull(), "missing_id")))


def first_completed_or_latest(cards: DataFrame) -> DataFrame:
    """The one card per event that counts. Choosing among chosen ones gives the same, so batches can be combined."""
    age = F.unix_micros("fetched_at")
    order = [-F.col("is_completed"), F.when(F.col("is_completed") == 1, age).otherwise(-age), F.col("url"), F.col("ordinal")]
    return pick(cards, ["event_id"], order)


PLACEMENTS = RecordSpec(
    rows="div.placements div.placement",
    fields={
        "team_href": Field("a[href*='/team/']", attr="href"),
        "team_name": Field("a[href*='/team/']"),
        "place": Field("div.placement-text"),
        "prize": Field(".prize"),
        "qualifier": Field("div.qualifier"),
    },
)


def placement_rows(pages: DataFrame) -> DataFrame:
    """Every placement of the latest event pages, typed."""
    return extract_captures(pages, ["event"], PLACEMENTS).select(
        "url", "fetched_at", "ordinal",
        U.page_id(F.col("url")).alias("event_id"),
        U.id_at(F.col("team_href")).alias("team_id"),
        "team_name",
        first_number(F.col("place")).alias("placement"),
        F.col("prize"),
        N.parse_money(F.col("prize")).alias("prize_usd"),
        F.col("qualifier").alias("qualified_via"),
    ).withColumn("reason", F.coalesce(
        unless(F.col("team_id") > 0, "missing_id"),
        unless(F.col("placement").isNotNull() | F.col("prize").isNotNull(), "no_place_or_prize"),
    ))


def extract_placements(pages: DataFrame) -> DataFrame:
    return choose_placements(placement_rows(pages))


def choose_placements(records: DataFrame) -> DataFrame:
    """One placement row per event and team; a repeated team keeps its last row."""
    order = [desc_time(F.col("fetched_at")), F.col("url"), -F.col("ordinal")]
    chosen = pick(kept(records), ["event_id", "team_id"], order)
    return chosen.select("event_id", "team_id", "team_name", "placement", "prize", "prize_usd", "qualified_via")


# -- rankings ---------------------------------------------------------------------------------------

RANKING = RecordSpec(
    rows="div.ranked-team",
    fields={
        "position": Field("span.position"),
        "team_name": Field("a.name"),
        "team_href": Field("a.name", attr="href"),
        "points": Field("span.points"),
        "change_class": Field(".change", attr="class"),
        "change_text": Field(".change"),
        "has_change": Field(".change", count=True),
    },
)


def ranking_rows(pages: DataFrame) -> DataFrame:
    """Every team of the latest ranking pages, typed."""
    raw = extract_captures(pages, ["ranking"], RANKING)
    change = N.parse_int(F.col("change_text"))
    down = F.coalesce(F.col("change_class").contains("down"), F.lit(False))
    rank_change = (
        F.when(F.col("has_change") == 0, F.lit(None).cast("bigint"))
        .when(F.col("change_text").isNull(), F.lit(0).cast("bigint"))
        .when(F.trim(F.col("change_text")) == "-", F.lit(None).cast("bigint"))
        .when(down & (change > 0), -change)
        .otherwise(change)
    )
    return raw.select(
        "url", "fetched_at", "ordinal",
        F.coalesce(F.col("item_key"), F.date_format(capture_date(F.col("fetched_at")), "yyyy-MM-dd")).alias("snapshot_date"),
        N.parse_int(F.col("position")).alias("rank"),
        U.id_at(F.col("team_href")).alias("team_id"),
        F.col("team_name"),
        N.parse_int(F.col("points")).alias("points"),
        rank_change.alias("rank_change"),
    ).withColumn("reason", unless(F.col("rank").isNotNull() & F.col("team_name").isNotNull(), "missing_rank_or_name"))


def extract_team_rankings(pages: DataFrame) -> DataFrame:
    return choose_team_rankings(ranking_rows(pages))


def choose_team_rankings(records: DataFrame) -> DataFrame:
    """Weekly ranking rows; per date and rank the latest capture, then the last row, wins."""
    order = [desc_time(F.col("fetched_at")), F.col("url"), -F.col("ordinal")]
    chosen = pick(kept(records), ["snapshot_date", "rank"], order)
    return chosen.select("snapshot_date", "rank", "team_id", "team_name", "points", "rank_change")


# -- news -------------------------------------------------------------------------------------------

NEWS = RecordSpec(
    rows="div.article, div.newsline, a.newsline",
    fields={
        "tag": Field(None, attr="href"),
        "news_href": Field("a[href*='/news/']", attr="href"),
        "title": Field("div.title"),
        "newstext": Field(".newstext"),
        "row_text": Field(None),
        "date_text": Field(".date, time"),
        "author": Field(".author"),
        "category": Field(".category"),
        "team_hrefs": Field("a[href*='/team/']", attr="href", many=True),
        "player_hrefs": Field("a[href*='/player/']", attr="href", many=True),
        "event_hrefs": Field("a[href*='/events/']", attr="href", many=True),
    },
)


def _first_positive_id(hrefs: Column) -> Column:
    ids = F.filter(F.transform(hrefs, lambda h: U.id_at(h)), lambda x: x > 0)
    return F.try_element_at(ids, F.lit(1))


def news_rows(pages: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """Every article of the latest monthly archives, typed."""
    raw = extract_captures(pages, ["news_archive"], NEWS)
    row_href = F.when(U.news_id(F.col("tag")).isNotNull(), F.col("tag"))
    href = F.coalesce(row_href, F.col("news_href"))
    is_link_row = F.col("tag").isNotNull()
    title = F.coalesce(F.col("title"), F.col("newstext"), F.when(is_link_row, F.col("row_text")))
    return raw.select(
        "url", "fetched_at", "ordinal",
        U.news_id(href).alias("news_id"),
        title.alias("title"),
        D.free_text_date(F.col("date_text")).alias("date"),
        "author", "category",
        U.absolute(href, base).alias("source_url"),
        _first_positive_id(F.col("team_hrefs")).alias("related_team_id"),
        _first_positive_id(F.col("player_hrefs")).alias("related_player_id"),
        _first_positive_id(F.col("event_hrefs")).alias("related_event_id"),
    ).withColumn("reason", unless(F.col("news_id") > 0, "missing_id"))


def extract_news(pages: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    return choose_news(news_rows(pages, base))


def choose_news(records: DataFrame) -> DataFrame:
    """News rows from monthly archives; per news id the latest capture, then the first row, wins."""
    chosen = pick(kept(records), ["news_id"], [desc_time(F.col("fetched_at")), F.col("url"), F.col("ordinal")])
    return chosen.select(
        "news_id", "title", "date", "author", "category", "source_url",
        "related_team_id", "related_player_id", "related_event_id",
    )


# -- yearly top-20 articles -------------------------------------------------------------------------


_TEAM = "a[href*='/team/']"
RANKED = ("player_hrefs", "player_names", "team_names", "ranks", "ratings")


def _table_ranks(page: dom.Node) -> Iterator[tuple[int, dom.Node, dom.Node | None, str | None]]:
    """Rank, player, team and rating of the table rows that hold a rank from 1 to 20."""
    for row in dom.select(page, "table tr"):
        cells, player = dom.select(row, "td"), dom.select_one(row, _PLAYER)
        rank = re.sub("[^0-9-]", "", (cells[0].text() or "") if cells else "")
        if player is not None and len(cells) >= 2 and rank.isdecimal() and 1 <= int(rank) <= 20:
            yield int(rank), player, dom.select_one(row, _TEAM), cells[-1].text() if len(cells) >= 3 else None


def _prose_ranks(page: dom.Node) -> Iterator[tuple[int, dom.Node, dom.Node | None, str | None]]:
    """The same for players linked in an article's prose, numbered in order of appearance.

    A mark such as #5 in the element around a link sets the number there and for the players after it. The count
    runs over all players (a countdown from #20 goes on past it); ranks outside 1 to 20 are dropped.
    """
    seen: set[int] = set()
    offset = 0
    for link in dom.select(page, f"div.article-body {_PLAYER}"):
        player = [part for part in link.get("href").split("/") if part][-2:-1]
        if not player or not player[0].isdecimal() or int(player[0]) in seen:
            continue
        seen.add(int(player[0]))
        marks = [int(n) for n in re.findall("#([0-9]+)", link.parent.text() or "")]
        marks = [n for n in marks if 1 <= n <= 20]
        if marks:
            offset = marks[0] - len(seen)
        if 1 <= len(seen) + offset <= 20:
            around = dom.closest(link.parent, "p, li, h1, h2, h3, h4, div")
            rating = re.search(r"[0-9]+\.[0-9]+", around.text() or "")
            yield len(seen) + offset, link, dom.select_one(around, _TEAM), rating and rating[0]


def _ranked_players(page: dom.Node, url, prose_only: bool):
    """All ranked players of an article in one record: those of its tables, or else of its prose."""
    players = [] if prose_only else list(_table_ranks(page))
    players = players or list(_prose_ranks(page))
    values = [(p.get("href"), p.text(), dom.text_of(team), str(rank), rating) for rank, p, team, rating in players]
    yield dict(zip(RANKED, map(list, zip(*values)) if values else [[]] * len(RANKED)))


def ranked_players(pages: DataFrame, prose_only: bool = False) -> DataFrame:
    """Ranked players of the latest article of each year, never a mix of two articles."""
    article = PageFunction(partial(_ranked_players, prose_only=prose_only), dict.fromkeys(RANKED, STRINGS))
    raw = extract_captures(pages, ["top20"], article, page=[F.col("item_key")])
    latest = pick(raw, ["item_key"], [desc_time(F.col("fetched_at")), F.col("url")])
    players = latest.select("url", "fetched_at", F.col("item_key").try_cast("bigint").alias("year"), F.posexplode(F.arrays_zip(*RANKED)).alias("place", "p"))
    return players.select(
        "url", "fetched_at", "year", "place",
        F.col("p.ranks").cast("bigint").alias("rank"),
        U.id_at(F.col("p.player_hrefs")).alias("player_id"),
        F.col("p.player_names").alias("player_name"),
        F.col("p.team_names").alias("team_name"),
        N.parse_float(F.col("p.ratings")).alias("rating"),
    )


def infer_ranks(pages: DataFrame) -> DataFrame:
    """Rank per year and player (1 to 20), read from the prose of the year's article."""
    return ranked_players(pages, prose_only=True).select("year", "player_id", "rank")


def extract_player_rankings(pages: DataFrame) -> DataFrame:
    """Yearly top-20 rows: table rows where an article has them, else prose rows."""
    return choose_player_rankings(ranked_players(pages))


def choose_player_rankings(records: DataFrame) -> DataFrame:
    """Per year and rank the first row."""
    return pick(records, ["year", "rank"], [F.col("place")]).select(
        "year", "rank", "player_id", "player_name", "team_name", "rating"
    )

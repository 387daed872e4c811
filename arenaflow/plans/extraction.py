"""Extraction jobs over a folder of captured pages (``raw_pages``), one per page layout.

Each job reads the pages with their declared schema, routes them by URL, parses the chosen captures
once and returns the typed table the layout feeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.functions import numbers as N
from arenaflow.operators import entity_pages as E
from arenaflow.operators import integrity as I
from arenaflow.operators import match_pages as MP
from arenaflow.operators import tables as T
from arenaflow.operators.extract import Field, RecordSpec, extract
from arenaflow.operators.choose import pick
from arenaflow.operators.pages import extract_captures, read_all_pages, read_pages
from arenaflow.operators.roster import roster_union
from arenaflow.session import ensure_checkpoint_dir, new_run_folder, new_run_id
from arenaflow.sources.tables import read_table
from arenaflow.operators import worklist as W


def extract_results_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    return MP.extract_results(read_pages(spark, root), base)


def extract_schedule_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    return MP.extract_schedule(read_pages(spark, root), base)


def extract_map_results_job(spark: SparkSession, root: str) -> DataFrame:
    return MP.extract_map_results(read_pages(spark, root))


def extract_scoreboard_links_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    return MP.extract_scoreboard_links(read_pages(spark, root), base)


def scoreboard_links(checkpoints: DataFrame, links: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """The scoreboard work list: link records seen on match pages, then the stored ones.

    ``links`` holds link records extracted from pages (or a link table loaded from them); a record
    there wins over one from the run-state files for the same ``mapstats_id``.
    """
    cols = ["mapstats_id", "match_id", "map_number", "map_name"]
    stored = W.worklist_records(checkpoints, base).select(*cols, F.lit(1).alias("_p"))
    seen = links.select(*cols, F.lit(0).alias("_p"))
    return pick(stored.unionByName(seen).where(F.col("match_id").isNotNull()), ["mapstats_id"], [F.col("_p")]).drop("_p")


def extract_scoreboards_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    """Scoreboard player rows keyed through the scoreboard work list.

    Link records come from the stored work list (run-state files) and from the match pages of this
    corpus; a record extracted from a page wins over a stored one.
    """
    pages = read_pages(spark, root)
    links = scoreboard_links(read_table(spark, root, "checkpoints"), MP.extract_scoreboard_links(pages, base), base)
    return MP.extract_scoreboards(pages, links)


def side_scoreboards_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    """Scoreboard rows per side with a fixed column list; a link seen on a match page wins over a stored record."""
    pages = read_pages(spark, root)
    cols = ["mapstats_id", "match_id", "map_number", "map_name"]
    stored = W.worklist_records(read_table(spark, root, "checkpoints"), base).select(*cols, F.lit(1).alias("rank"))
    seen = MP.extract_scoreboard_links(pages, base).select(*cols, F.lit(0).alias("rank"))
    return MP.side_scoreboards(pages, pick(seen.unionByName(stored), ["mapstats_id"], [F.col("rank")]))


def extract_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_listings(read_pages(spark, root))


def extract_players_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_players(read_pages(spark, root))


def extract_player_career_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_player_career(read_pages(spark, root))


def extract_player_events_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_player_events(read_all_pages(spark, root))


def extract_player_maps_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_player_maps(read_all_pages(spark, root))


def extract_teams_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_teams(read_pages(spark, root))


def extract_team_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_team_stats(read_all_pages(spark, root))


def extract_team_maps_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_team_maps(read_pages(spark, root))


def extract_rosters_job(spark: SparkSession, root: str) -> DataFrame:
    """Roster history per team from the latest team pages, cleaned like the stored history."""
    ensure_checkpoint_dir(spark)
    return roster_union(E.roster_rows(read_pages(spark, root)).checkpoint())  # used several times, parsed once


def roster_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Members and past stints of every team page as one history; entries without a player go to ``rejects``."""
    ensure_checkpoint_dir(spark)
    rows = E.memberships(read_pages(spark, root)).checkpoint()  # used several times, parsed once
    missing = rows.where(F.col("player_id").isNull()).drop("member", "reason")
    I.write_rejects(I.as_rejects(missing, new_run_id(), "roster_history", "missing_player_id"), out or new_run_folder(spark, "roster"))
    return E.roster_of(rows)


def extract_events_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    return E.extract_events(read_all_pages(spark, root), base)


def extract_placements_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_placements(read_pages(spark, root))


def extract_team_rankings_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_team_rankings(read_pages(spark, root))


def extract_player_rankings_job(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_player_rankings(read_pages(spark, root))


def infer_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    return E.infer_ranks(read_pages(spark, root))


def extract_news_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    return E.extract_news(read_pages(spark, root), base)


# -- generic extraction ---------------------------------------------------------------------------

# Every link of every usable page: the generic element extractor with a two-field spec.
LINKS = RecordSpec(rows="a[href]", fields={"text": Field(None), "href": Field(None, attr="href")})


def extract_records_job(spark: SparkSession, root: str, spec: RecordSpec = LINKS) -> DataFrame:
    """One row per element matched by ``spec`` on every usable capture (default: every link)."""
    from arenaflow.operators.pages import route

    pages = route(read_pages(spark, root)).where(F.col("usable") == 1)
    return extract(pages.select("url", "fetched_at", "html", "kind"), spec, keep=("url", "fetched_at", "kind"))


# Counts and averages that statistics tables share, whatever their layout.
TABLE_COLUMNS = {
    "maps": T.Col(("maps", "times played"), kind="count"),
    "kills": T.Col(("kills", "k"), kind="count"),
    "deaths": T.Col(("deaths", "d"), kind="count"),
    "rating": T.Col(("rating 2.0", "rating2.0", "rating"), kind="float"),
    "kast": T.Col(("kast",), kind="percent"),
    "adr": T.Col(("adr",), kind="float"),
}
TABLE_KINDS = ("scoreboard", "team_maps", "player_events", "player_maps", "listing")


def extract_header_table_job(
    spark: SparkSession, root: str, kinds: Sequence[str] = TABLE_KINDS, columns: dict[str, T.Col] = TABLE_COLUMNS
) -> DataFrame:
    """Every row of the statistics tables on the latest pages of some kinds, with the typed ``columns`` asked for.

    A column that a table doesn't have is NULL, or is read from its stated position if no other header claims that.
    """
    raw = extract_captures(read_all_pages(spark, root), kinds, T.header_table(columns))
    return raw.select("url", "fetched_at", "table_no", "ordinal", *T.typed(columns))


def extract_label_values_job(
    spark: SparkSession, root: str, kinds: Sequence[str] = ("player_stats", "team_stats"),
    columns: dict[str, T.Col] = E.TEAM_METRICS | E.CAREER_METRICS,
) -> DataFrame:
    """One row per overview page with the typed ``columns`` asked for, found by their labels; absent ones are NULL."""
    raw = extract_captures(read_all_pages(spark, root), kinds, T.label_values(columns))
    return raw.select("url", "fetched_at", *T.typed(columns))


HEADSHOT_CELLS = {"headshots": MP.SCOREBOARD_COLUMNS["hs"], "kills": T.Col(("k (hs)", "kills (hs)"), exact=True)}


def split_count_percent_job(spark: SparkSession, root: str) -> DataFrame:
    """Headshots of every scoreboard row as a count and a percent.

    A column of their own holds ``'7 (53.8%)'``, ``'53.8%'`` or ``'7'``. Tables without one write the count in
    parentheses behind the kills: ``'15 (7)'``. ``cell`` is the text that was read.
    """
    rows = extract_captures(read_pages(spark, root), ["scoreboard"], T.header_table(HEADSHOT_CELLS))
    count, percent = N.split_count_percent(F.col("headshots"))
    behind = F.regexp_extract("kills", r"\(\s*([0-9]+)\s*\)", 1).try_cast("bigint")
    own = F.col("headshots").isNotNull()
    return rows.where(own | F.col("kills").isNotNull()).select(
        "url", "ordinal", F.coalesce("headshots", "kills").alias("cell"),
        F.when(own, count).otherwise(behind).alias("count"), percent.alias("percent"),
    )


DATE_RANGES = RecordSpec(rows="span.event-date, div.eventdate, td.col-date", fields={"text": Field(None)})


def extract_text_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Age, birth date and flag code from player pages, placements from event pages, date ranges from event lists.

    ``source`` tells which kind of text a row comes from; fields of other kinds are NULL.
    """
    pages = read_all_pages(spark, root)
    fields = {"placement": "bigint", "age": "bigint", "birth_date": "string", "country_code": "string",
              "date_start": "string", "date_end": "string"}

    def row(source: str, text: str, **found: Column) -> list[Column]:
        absent = F.lit(None)
        return ["url", F.lit(source).alias("source"), F.col(text).alias("text")] + [
            found.get(name, absent).cast(kind).alias(name) for name, kind in fields.items()
        ]

    players = extract_captures(pages, ["player"], E.PLAYER_PROFILE).select(*row(
        "player", "age_text",
        age=E.rx(F.col("age_text"), r"([0-9]+)\s*years"),
        birth_date=E.rx(F.col("age_text"), r"\(([^)]*)\)"),
        country_code=E.flag_code(F.col("flag_src")),
    ))
    places = extract_captures(pages, ["event"], E.PLACEMENTS).select(
        *row("placement", "place", placement=E.first_number(F.col("place")))
    )
    days = F.regexp_extract_all("text", F.lit(r"([0-9]{4}-[0-9]{2}-[0-9]{2})"), 1)
    ranges = extract_captures(pages, ["events_list", "event"], DATE_RANGES).select(
        *row("date_range", "text", date_start=F.get(days, 0), date_end=F.get(days, 1))
    )
    return players.unionByName(places).unionByName(ranges)


def keyword_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Flags from markers or keywords: ``is_retired`` per player page; ``is_active`` and ``is_coach`` per team page.

    A team page has ``is_coach`` 1 if any of its members or past members is a coach, and no such row without members.
    """
    pages = read_pages(spark, root)
    players = extract_captures(pages, ["player"], E.PLAYER_PROFILE).select(
        "url", F.lit("is_retired").alias("flag"), F.col("retired").alias("value")
    )
    teams = extract_captures(pages, ["team"], E.TEAM_PAGE)
    profile = F.col("part") == "profile"
    member = E.membership_rows(teams, "part", "disbanded").where((F.col("part") == "profile") | F.col("player_id").isNotNull())
    active = F.when(F.col("disbanded") > 0, 0).otherwise(1)
    flags = member.select(
        "url", F.when(profile, "is_active").otherwise("is_coach").alias("flag"),
        F.when(profile, active).otherwise(F.col("is_coach")).cast("bigint").alias("value"),
    )
    return players.unionByName(flags.groupBy("url", "flag").agg(F.max("value").alias("value")))


def url_keys_job(spark: SparkSession, root: str) -> DataFrame:
    from arenaflow.operators.pages import url_key_report

    return url_key_report(read_pages(spark, root))


def absolute_urls_job(spark: SparkSession, root: str, base: str = config.DEFAULT_SITE) -> DataFrame:
    from arenaflow.operators.pages import absolute_url_report

    return absolute_url_report(read_pages(spark, root), base)



# Reference SQL (DuckDB dialect, tables as views under their own names) for the URL jobs.

URL_KEYS_SQL = """
WITH u AS (SELECT DISTINCT url FROM raw_pages WHERE url IS NOT NULL),
s AS (SELECT url, list_filter(string_split(url, '/'), lambda x: x <> '') AS segs FROM u)
SELECT url,
  CASE WHEN regexp_full_match(segs[-2], '[+-]?[0-9]+') THEN TRY_CAST(segs[-2] AS BIGINT) END AS path_id,
  segs[-1] AS slug,
  TRY_CAST(NULLIF(regexp_extract(url, '/mapstatsid/([0-9]+)/', 1), '') AS BIGINT) AS mapstats_id,
  TRY_CAST(NULLIF(regexp_extract(url, '/news/([0-9]+)[/-]', 1), '') AS BIGINT) AS news_id
FROM s
"""

ABSOLUTE_URLS_SQL = """
SELECT url, CASE WHEN starts_with(url, '/') THEN 'https://arena-stats.example' || url ELSE url END AS absolute
FROM (SELECT DISTINCT url FROM raw_pages WHERE url IS NOT NULL)
"""

"""Page corpus jobs: scanning captures, routing them and reading keys from their URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.text import SQL_SPACE
from arenaflow.operators import integrity as I
from arenaflow.operators import pages as P
from arenaflow.session import new_run_folder, new_run_id


def page_scan_job(spark: SparkSession, root: str, out: str | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Captured pages with a declared schema; rows without a URL go to ``rejects``.

    ``pages`` holds captures read from elsewhere (:mod:`arenaflow.sources.captures`) in place of the stored ones.
    """
    out = out or new_run_folder(spark, "page_scan")
    captures, unusable = P.page_scan(P.read_pages(spark, root) if pages is None else pages)
    I.write_rejects(I.as_rejects(unusable, new_run_id(), "page_scan", "missing_url"), out)
    return captures


def route_pages_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Kind, key and usability of every capture; unusable captures go to ``rejects`` with a reason."""
    out = out or new_run_folder(spark, "route")
    routed = P.route(P.read_pages(spark, root))
    bad = routed.where(F.col("usable") == 0)
    I.write_rejects(
        I.as_rejects(bad.select("url", "fetched_at", "http_status", "kind", "item_key", "reason"), new_run_id(), "route", F.col("reason"), F.col("url")),
        out,
    )
    return routed.select("url", "fetched_at", "kind", "item_key", "usable")


# Reference SQL (DuckDB dialect) for the page scan: every row with a non-blank URL, unchanged.
PAGE_SCAN_SQL = f"""
SELECT url, html, fetched_at, http_status FROM raw_pages
WHERE url IS NOT NULL AND regexp_replace(url, '{SQL_SPACE}', '', 'g') <> ''
"""

# Reference SQL (DuckDB dialect) for routing: the page kind from the URL path, its key, and whether the
# capture is usable (HTML present, a 2xx status other than the challenge ones, no challenge title).
_PATH = r"regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', '')"
_KINDS = [
    ("results", r"^/results/?(\?.*)?$"),
    ("schedule", r"^/matches/?([?#].*)?$"),
    ("match", r"^/matches/[0-9]+([/?#].*)?$"),
    ("scoreboard", r"^/stats/matches/mapstatsid/[0-9]+([/?#].*)?$"),
    ("player_events", r"^/stats/players/events/[0-9]*([/?#].*)?$"),
    ("player_maps", r"^/stats/players/maps/[0-9]*([/?#].*)?$"),
    ("player_stats", r"^/stats/players/[0-9]+([/?#].*)?$"),
    ("listing", r"^/stats/(players|teams)/?(\?.*)?$"),
    ("player", r"^/player/[0-9]+([/?#].*)?$"),
    ("team", r"^/team/[0-9]+([/?#].*)?$"),
    ("team_maps", r"^/stats/teams/maps/[0-9]*([/?#].*)?$"),
    ("team_stats", r"^/stats/teams/[0-9]+([/?#].*)?$"),
    ("events_list", r"^/events(/archive)?/?(\?.*)?$"),
    ("event", r"^/events/[0-9]+([/?#].*)?$"),
    ("ranking", r"^/ranking/teams([/?#].*)?$"),
    ("top20", r"^/news/top-20-players-of-[0-9]{4}([/?#].*)?$"),
    ("news_archive", r"^/news/archive/[0-9]{4}/[A-Za-z]+([/?#].*)?$"),
]
_KIND_SQL = "CASE " + " ".join(f"WHEN regexp_matches(path, '{rx}') THEN '{k}'" for k, rx in _KINDS) + " ELSE 'other' END"
_RANKING = r"^/ranking/teams/([0-9]{4})/([A-Za-z]+)/([0-9]{1,2})([/?#].*)?$"
_ARCHIVE = r"^/news/archive/([0-9]{4})/([A-Za-z]+)"
_KEY_SQL = f"""coalesce(
  nullif(regexp_extract(path, '^/(results|stats/players|stats/teams|events|events/archive)/?\\?(.*&)?offset=([0-9]+)', 3), ''),
  nullif(regexp_extract(path, '^/(matches|stats/matches/mapstatsid|stats/players/events|stats/players/maps|stats/players|player|team|stats/teams/maps|stats/teams|events)/([0-9]+)([/?#].*)?$', 2), ''),
  strftime(try_strptime(regexp_extract(path, '{_RANKING}', 1) || ' ' || lower(regexp_extract(path, '{_RANKING}', 2))
           || ' ' || regexp_extract(path, '{_RANKING}', 3), '%Y %B %d'), '%Y-%m-%d'),
  strftime(try_strptime(regexp_extract(path, '{_ARCHIVE}', 1) || ' ' || lower(regexp_extract(path, '{_ARCHIVE}', 2)) || ' 1',
           '%Y %B %d'), '%Y-%m'),
  nullif(regexp_extract(path, '^/news/top-20-players-of-([0-9]{{4}})([/?#].*)?$', 1), ''))"""
ROUTE_PAGES_SQL = f"""
WITH p AS (SELECT *, {_PATH} AS path FROM raw_pages)
SELECT url, fetched_at, {_KIND_SQL} AS kind, {_KEY_SQL} AS item_key,
  CASE WHEN html IS NULL OR http_status IN (403, 429, 503) OR http_status IS NULL
         OR http_status < 200 OR http_status > 299
         OR regexp_matches(regexp_extract(html, '(?is)<title[^>]*>(.*?)</title>', 1), 'Just a moment|Attention Required')
       THEN 0 ELSE 1 END AS usable
FROM p
"""

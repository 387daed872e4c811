"""Captured pages: reading, routing by URL, and choosing each URL's latest usable capture."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions import urls as U
from arenaflow.functions.text import nullif_empty
from arenaflow.operators import extract as X

# Kinds of page by path, tried in order: (kind, path pattern, pattern group holding the key).
# Keys are ids, listing offsets, years; ranking and news archive keys are built separately below.
KIND_RULES: tuple[tuple[str, str, int], ...] = (
    ("results", r"^/results(?:/)?(?:\?(?:.*&)?offset=([0-9]+).*|\?.*)?$", 1),
    ("schedule", r"^/matches/?(?:[?#].*)?$", 0),
    ("match", r"^/matches/([0-9]+)(?:[/?#].*)?$", 1),
    ("scoreboard", r"^/stats/matches/mapstatsid/([0-9]+)(?:[/?#].*)?$", 1),
    ("player_events", r"^/stats/players/events/([0-9]+)?(?:[/?#].*)?$", 1),
    ("player_maps", r"^/stats/players/maps/([0-9]+)?(?:[/?#].*)?$", 1),
    ("player_stats", r"^/stats/players/([0-9]+)(?:[/?#].*)?$", 1),
    ("listing", r"^/stats/(?:players|teams)/?\?(?:.*&)?offset=([0-9]+).*$", 1),
    ("listing", r"^/stats/(?:players|teams)/?(?:\?.*)?$", 0),
    ("player", r"^/player/([0-9]+)(?:[/?#].*)?$", 1),
    ("team", r"^/team/([0-9]+)(?:[/?#].*)?$", 1),
    ("team_maps", r"^/stats/teams/maps/([0-9]+)?(?:[/?#].*)?$", 1),
    ("team_stats", r"^/stats/teams/([0-9]+)(?:[/?#].*)?$", 1),
    ("events_list", r"^/events(?:/archive)?/?(?:\?(?:.*&)?offset=([0-9]+).*|\?.*)?$", 1),
    ("event", r"^/events/([0-9]+)(?:[/?#].*)?$", 1),
    ("ranking", r"^/ranking/teams(?:[/?#].*)?$", 0),
    ("top20", r"^/news/top-20-players-of-([0-9]{4})(?:[/?#].*)?$", 1),
    ("news_archive", r"^/news/archive/([0-9]{4})/([A-Za-z]+)(?:[/?#].*)?$", 0),
)

CHALLENGE_STATUSES = (403, 429, 503)
CHALLENGE_TITLES = ("Just a moment", "Attention Required")
_RANKING_DATE = r"^/ranking/teams/([0-9]{4})/([A-Za-z]+)/([0-9]{1,2})(?:[/?#].*)?$"
_NEWS_MONTH = r"^/news/archive/([0-9]{4})/([A-Za-z]+)"


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ``raw_pages`` table with its declared schema."""
    from arenaflow.sources.tables import read_table

    return read_table(spark, root, "raw_pages")


def read_all_pages(spark: SparkSession, root: str) -> DataFrame:
    """All captures: ``raw_pages``, and ``stats_pages`` with event listings and further statistics pages."""
    from arenaflow.sources.tables import read_table

    return read_pages(spark, root).unionByName(read_table(spark, root, "stats_pages"))


def page_scan(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(captures, unusable)``: rows with a URL pass unchanged; NULL or blank URLs are set aside."""
    blank = F.col("url").isNull() | (F.regexp_replace(F.col("url"), r"(?U)\s", "") == "")
    return pages.where(~blank), pages.where(blank)


def page_kind(path: Column) -> Column:
    expr = None
    for kind, pattern, _ in KIND_RULES:
        expr = (F.when(path.rlike(pattern), F.lit(kind)) if expr is None
                else expr.when(path.rlike(pattern), F.lit(kind)))
    return expr.otherwise(F.lit("other"))


def _month_number(name: Column) -> Column:
    return F.date_format(F.try_to_date(F.concat(F.lit("2000 "), name, F.lit(" 1")), "yyyy MMMM d"), "MM")


_OFFSET = r"^/(?:results|stats/players|stats/teams|events|events/archive)/?\?(?:.*&)?offset=([0-9]+)"
_ID_AFTER_PREFIX = (
    r"^/(?:matches|stats/matches/mapstatsid|stats/players/events|stats/players/maps|stats/players"
    r"|player|team|stats/teams/maps|stats/teams|events)/([0-9]+)(?:[/?#].*)?$"
)
_TOP20_YEAR = r"^/news/top-20-players-of-([0-9]{4})(?:[/?#].*)?$"


def page_key(path: Column) -> Column:
    """Id, listing offset, ranking date (``yyyy-MM-dd``), archive month (``yyyy-MM``) or top-20 year.

    Each key form has its own path shape, so the key is read without looking at the page kind (which
    keeps the generated code small).
    """
    ranking_date = F.date_format(
        F.try_to_date(
            F.concat_ws(" ", *(F.regexp_extract(path, _RANKING_DATE, i) for i in (1, 2, 3))), "yyyy MMMM d"
        ),
        "yyyy-MM-dd",
    )
    month = _month_number(F.regexp_extract(path, _NEWS_MONTH, 2))
    news_month = F.when(month.isNotNull(), F.concat_ws("-", F.regexp_extract(path, _NEWS_MONTH, 1), month))
    return F.coalesce(
        nullif_empty(F.regexp_extract(path, _OFFSET, 1)),
        nullif_empty(F.regexp_extract(path, _ID_AFTER_PREFIX, 1)),
        ranking_date,
        news_month,
        nullif_empty(F.regexp_extract(path, _TOP20_YEAR, 1)),
    )


def title_of(html: Column) -> Column:
    return F.regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title>", 1)


def unusable_reason(html: Column, status: Column) -> Column:
    """Why a capture cannot be used (NULL when it can)."""
    challenge_title = title_of(html).rlike("|".join(re.escape(t) for t in CHALLENGE_TITLES))
    return (
        F.when(html.isNull(), F.lit("failed_capture"))
        .when(status.isin(*CHALLENGE_STATUSES), F.lit("challenge_status"))
        .when(status.isNull() | (status < 200) | (status > 299), F.lit("http_error"))
        .when(challenge_title, F.lit("challenge_page"))
    )


def route(pages: DataFrame) -> DataFrame:
    """Add ``path``, ``kind``, ``item_key``, ``usable`` and ``reason`` to every captured page."""
    path = U.site_path(F.col("url"))
    reason = unusable_reason(F.col("html"), F.col("http_status"))
    return (
        pages.withColumn("path", path)
        .withColumn("kind", page_kind(F.col("path")))
        .withColumn("item_key", page_key(F.col("path")))
        .withColumn("reason", reason)
        .withColumn("usable", F.when(F.col("reason").isNull(), 1).otherwise(0))
    )


def usable_pages(pages: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Usable captures of the given kinds, with their routing columns."""
    return route(pages).where((F.col("usable") == 1) & F.col("kind").isin(*kinds))


def extract_captures(
    pages: DataFrame, kinds: Sequence[str], extractor, latest: bool = True, page: Sequence[Column] | None = None
) -> DataFrame:
    """Rows extracted from usable captures of ``kinds``; with ``latest``, only from each page's latest capture.

    The latest capture is found from the narrow columns first, so no other is parsed. ``page`` lists what names
    a page: by default its site path, so a site-relative capture and an absolute one of the same page compete.
    Parsing costs far more than moving a page, so captures are dealt out by page and time: a large file or a page
    captured very often is no task of its own, and the choice joins on the same keys without moving them again.
    Extracted rows carry ``url``, ``fetched_at``, ``item_key`` and ``ordinal``.
    """
    named = [c.alias(f"_page{i}") for i, c in enumerate(page or [U.site_path(F.col("url"))])]
    keys = [*(f"_page{i}" for i in range(len(named))), "fetched_at"]
    usable = usable_pages(pages, kinds)
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = usable.select("url", "fetched_at", "html", "item_key", *named).repartition(tasks, *keys)
    if latest:
        last = usable.select("fetched_at", *named).groupBy(*keys[:-1]).agg(F.max("fetched_at").alias("fetched_at"))
        chosen = chosen.join(last.hint("shuffle_hash"), keys, "left_semi")
    return X.extract(chosen, extractor, keep=("url", "fetched_at", "item_key"))


def url_key_report(pages: DataFrame) -> DataFrame:
    """Per distinct URL: the id by path position, the slug, the scoreboard id and the news id."""
    u = pages.select("url").where(F.col("url").isNotNull()).distinct()
    return u.select(
        "url",
        U.id_at(F.col("url")).alias("path_id"),
        U.slug(F.col("url")).alias("slug"),
        U.mapstats_id(F.col("url")).alias("mapstats_id"),
        U.news_id(F.col("url")).alias("news_id"),
    )


def absolute_url_report(pages: DataFrame, base: str) -> DataFrame:
    u = pages.select("url").where(F.col("url").isNotNull()).distinct()
    return u.select("url", U.absolute(F.col("url"), base).alias("absolute"))


def routed_report(pages: DataFrame) -> DataFrame:
    return route(pages).select("url", "fetched_at", "kind", "item_key", "usable")


__all__ = [
    "KIND_RULES",
    "absolute_url_report",
    "extract_captures",
    "page_scan",
    "read_all_pages",
    "read_pages",
    "route",
    "routed_report",
    "url_key_report",
    "usable_pages",
]

"""Keys hidden in page URLs, and URL normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaflow.functions.text import nullif_empty


def path_segments(url: Column) -> Column:
    """The URL split on ``/`` with empty segments removed."""
    return F.array_remove(F.split(url, "/"), "")


def id_at(url: Column, position: int = -2) -> Column:
    """Integer id at a path position (default: second-last non-empty segment).

    Only an optional sign followed by digits counts as an id; anything else gives NULL.
    """
    seg = F.try_element_at(path_segments(url), F.lit(position if position < 0 else position + 1))
    return F.when(seg.rlike(r"^[+-]?[0-9]+$"), seg.try_cast("bigint"))


def page_id(url: Column) -> Column:
    """The id of the page that a URL names: its first path segment of digits, with or without a slug after it."""
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    return id_by_regex(path, r"/([0-9]+)(?:/|$)")


def slug(url: Column) -> Column:
    """The last non-empty path segment, unchanged (a query string stays attached)."""
    return F.try_element_at(path_segments(url), F.lit(-1))


def id_by_regex(url: Column, pattern: str) -> Column:
    """Integer captured by the first group of ``pattern``; NULL when absent."""
    return nullif_empty(F.regexp_extract(url, pattern, 1)).try_cast("bigint")


def mapstats_id(url: Column) -> Column:
    return id_by_regex(url, r"/mapstatsid/([0-9]+)/")


def news_id(url: Column) -> Column:
    """Digits after ``/news/`` when followed by ``/`` or ``-``."""
    return id_by_regex(url, r"/news/([0-9]+)[/-]")


def absolute(url: Column, base: str) -> Column:
    """Prefix the site base to links that start with ``/``; anything else is returned unchanged."""
    return F.when(url.startswith("/"), F.concat(F.lit(base.rstrip("/")), url)).otherwise(url)


def site_path(url: Column) -> Column:
    """The URL without scheme and host (``https://h/x?y`` → ``/x?y``); relative URLs unchanged."""
    return F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")

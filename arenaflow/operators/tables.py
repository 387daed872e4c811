"""Statistics tables and label/value lists with varying columns, read by a specification of columns.

A caller names the columns it wants, each with aliases in order of preference, a position for tables without a
fitting header, and how to read the text. The parse step finds the position of every column once per table layout
and returns one text per column, so no later step has to look at headers again.

A header fits an alias exactly, else if it holds the alias as whole words. One-letter aliases only match the first
word of a header, so ``a`` never hits ``player``. A repeated header counts at its last position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaflow.functions import numbers as N
from arenaflow.functions.text import blank_to_null
from arenaflow.operators import dom
from arenaflow.operators.extract import COUNT, STRING, STRINGS, PageFunction



def _count(text: Column) -> Column:
    """The first whole number of a text such as ``'23 (21)'`` or ``'1,204 maps'``."""
    return F.regexp_replace(F.regexp_extract(text, "[+-]?[0-9][0-9,]*", 0), ",", "").try_cast("bigint")


# How a column's text is read; ``int`` joins all digits of the text.
READERS = {
    "text": blank_to_null, "int": N.parse_int, "count": _count, "float": N.parse_float, "percent": N.parse_percent,
}


@dataclass(frozen=True)
class Col:
    """One wanted column.

    ``fallback`` is its position (from 0, or ``"last"``) where no header fits. ``avoid`` lists words that disqualify
    a header from a whole-word match (for example ``diff`` for a count); with ``exact`` there is no such match.
    ``kind`` is a key of :data:`READERS`.
    """

    aliases: tuple[str, ...]
    fallback: int | str | None = None
    avoid: tuple[str, ...] = ()
    kind: str = "text"
    exact: bool = False


def _holds(header: str, word: str) -> bool:
    pattern = rf"^{re.escape(word)}(?:\s|$)" if len(word) == 1 else rf"(?<!\w){re.escape(word)}(?!\w)"
    return re.search(pattern, header) is not None


def _header_position(headers: tuple[str, ...], col: Col) -> int | None:
    last = {header: i for i, header in enumerate(headers)}
    for alias in col.aliases:
        if alias in last:
            return last[alias]
    for alias in () if col.exact else col.aliases:
        fitting = [i for i, h in enumerate(headers) if _holds(h, alias) and not any(_holds(h, w) for w in col.avoid)]
        if fitting:
            return fitting[-1]
    return None


@lru_cache(maxsize=1024)
def positions(headers: tuple[str, ...], columns: tuple[tuple[str, Col], ...]) -> dict[str, int | str | None]:
    """Where each column stands in a table with these (normalised) headers; ``"last"`` depends on the row."""
    named = {name: _header_position(headers, col) for name, col in columns}
    taken = set(named.values())  # a position that a header gives to another column isn't free
    return {
        name: named[name] if named[name] is not None or col.fallback in taken else col.fallback for name, col in columns
    }


def normalize(header: str | None) -> str:
    return " ".join((header or "").lower().split())


def align(headers: list[str | None], cells: list[str | None], columns: tuple[tuple[str, Col], ...]) -> dict[str, str | None]:
    """A row's text for each column, and under ``{column}_header`` the header it was found by."""
    names = tuple(map(normalize, headers))
    out: dict[str, str | None] = {}
    for name, at in positions(names, columns).items():
        at = len(cells) - 1 if at == "last" else at
        out[name] = cells[at] if at is not None and 0 <= at < len(cells) else None
        out[f"{name}_header"] = names[at] if at is not None and 0 <= at < len(names) else None
    return out


def headers_of(table: dom.Node) -> list[str]:
    return [" ".join(t.strip() for t in th.strings() if t.strip()) for th in dom.select(table, "thead tr th")]


def _table_rows(page: dom.Node, url: str | None, columns: tuple[tuple[str, Col], ...], first: bool) -> Iterator[dict]:
    for number, table in enumerate(dom.select(page, "table.stats-table")[: 1 if first else None]):
        headers = headers_of(table)
        for row in dom.select(table, "tbody tr"):
            cells = [td.text() for td in dom.select(row, "td")]
            event = dom.select_one(row, "a[href*='/events/']")
            yield align(headers, cells, columns) | {
                "table_no": number, "n_cells": len(cells), "event_href": dom.attr_of(event, "href"), "event_name": dom.text_of(event),
            }


def header_table(columns: dict[str, Col], first: bool = False) -> PageFunction:
    """Rows of a page's statistics tables (or only its ``first`` one) with the texts of ``columns``.

    Each row also has ``table_no`` (from 0), ``n_cells`` and the event it links.
    """
    texts = dict.fromkeys(columns, STRING)
    output = {"table_no": COUNT, "n_cells": COUNT, "event_href": STRING, "event_name": STRING}
    return PageFunction(partial(_table_rows, columns=tuple(columns.items()), first=first), output | texts)


def _pairs(page: dom.Node) -> Iterator[tuple[str | None, str | None]]:
    """Label and value: the first two spans of each statistics row, then the first two cells of each table row."""
    for rows, parts in (("div.stats-row", "span"), ("tr", "td")):
        for row in dom.select(page, rows):
            found = dom.select(row, parts)
            if len(found) >= 2:
                yield found[0].text(), found[1].text()


def _label_row(page: dom.Node, url: str | None, columns: dict[str, Col]) -> Iterator[dict]:
    values = {(label or "").lower(): value for label, value in _pairs(page)}
    chosen = {name: next((a for a in col.aliases if a in values), None) for name, col in columns.items()}
    yield {"labels": list(values)} | {name: values.get(alias) for name, alias in chosen.items()}


def label_values(columns: dict[str, Col]) -> PageFunction:
    """One row per page with the values of ``columns``, found by their labels.

    A repeated label keeps its last value. Each column takes its first alias present, even if the value is unreadable.
    ``labels`` lists all labels of the page.
    """
    return PageFunction(partial(_label_row, columns=columns), {"labels": STRINGS} | dict.fromkeys(columns, STRING))


def typed(columns: dict[str, Col]) -> list[Column]:
    """The columns' texts read as their kinds."""
    return [READERS[col.kind](F.col(name)).alias(name) for name, col in columns.items()]

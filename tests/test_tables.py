"""Columns of statistics tables and label lists, found by specification."""

from __future__ import annotations

from arenaflow.operators import dom
from arenaflow.operators import tables as T


def aligned(headers, cells, columns):
    found = T.align(headers, cells, tuple(columns.items()))
    return tuple(found[name] for name in columns)


def test_positions_named_by_other_headers_are_not_free():
    columns = {"name": T.Col(("map",), 0), "ratio": T.Col(("k/d",), 1), "deaths": T.Col(("deaths",), 2)}
    assert aligned(["Map", "Deaths"], ["Nuke", "26"], columns) == ("Nuke", None, "26")
    assert aligned(["Map", "?", "?"], ["Dust", "1.2", "9"], columns) == ("Dust", "1.2", "9")


def test_aliases_count_in_their_order():
    columns = {"kills": T.Col(("kills", "k"), avoid=("diff",)), "rating": T.Col(("rating 2.0", "rating"), "last")}
    assert aligned(["K", "Rating", "Total  KILLS", "Rating 2.0"], ["1", "2", "3", "4"], columns) == ("1", "4")
    assert aligned(["Kick", "Kills diff", "K (hs)"], ["1", "2", "3"], columns) == ("3", "3")
    assert aligned(["Kills", "Kills"], ["1", "2", "3"], columns) == ("2", "3")  # last of equal headers; no rating header
    assert aligned([], ["1"], columns) == (None, "1")
    assert aligned([], [], columns) == (None, None)


def test_labels_pivot_to_columns():
    page = dom.parse(
        "<div class='stats-row'><span>Maps</span><span>3</span></div><div class='stats-row'><span>no value</span></div>"
        "<table><tr><td> MAPS </td><td>5</td></tr><tr><td>Rating</td><td>1.1</td></tr><tr><td>Rating 2.0</td><td></td></tr></table>"
    )
    columns = {"maps": T.Col(("maps played", "maps")), "rating": T.Col(("rating 2.0", "rating")), "wins": T.Col(("wins",))}
    (row,) = T.label_values(columns).rows_of(page, None)
    assert row == {"labels": ["maps", "rating", "rating 2.0"], "maps": "5", "rating": None, "wins": None}

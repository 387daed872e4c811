"""Dates from free text and from epoch values.

Nothing here reads the clock: bounds and open periods come from an explicit ``as_of`` date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaflow.functions.text import strip


def floor_div(x: Column, d: int) -> Column:
    """Exact integer floor division of a 64-bit value (no rounding through a double)."""
    return ((x - F.pmod(x, F.lit(d))).cast("decimal(38,0)") / F.lit(d)).cast("bigint")


def epoch_seconds_from_millis(ms: Column) -> Column:
    """Whole seconds of an epoch-millisecond value, floored."""
    return floor_div(ms, 1000)


def date_of_epoch_seconds(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    days = floor_div(seconds, 86400)
    in_range = days.between(-719162, 2932896)  # years 1 to 9999
    return F.when(in_range, F.date_from_unix_date(days.cast("int")))


# Month-name and numeric formats a news or roster date may be written in (whole text must match).
FREE_TEXT_DATE_FORMATS = (
    "yyyy-M-d",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "MMMM yyyy",
    "M/d/yyyy",
)

_EMPTY_WORDS = ("present", "current", "-")


def free_text_date(c: Column, formats=FREE_TEXT_DATE_FORMATS) -> Column:
    """Calendar date from free text, or NULL.

    An embedded ``yyyy-mm-dd`` that forms a valid date wins (the first valid one). Otherwise the
    stripped text must match one of ``formats`` entirely; ``present``, ``current``, ``-`` and blanks
    mean no date. Today's date is never used to fill a missing part.
    """
    embedded = F.filter(
        F.transform(F.regexp_extract_all(c, F.lit(r"([0-9]{4}-[0-9]{2}-[0-9]{2})"), 1),
                    lambda s: F.try_to_date(s, "yyyy-MM-dd")),
        lambda d: d.isNotNull(),
    )
    s = strip(c)
    # Four-digit years only: a longer digit run is not a year here.
    plausible = ~s.rlike(r"[0-9]{5}")
    parsed = F.coalesce(*[F.try_to_date(s, f) for f in formats])
    fallback = F.when(
        s.isNotNull() & (s != "") & ~F.lower(s).isin(*_EMPTY_WORDS) & plausible, parsed
    )
    return F.coalesce(F.try_element_at(embedded, F.lit(1)), fallback)

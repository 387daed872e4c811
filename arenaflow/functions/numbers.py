"""Lenient number parsing of scraped text and the derived ratios.

The parsing rules are deliberately character-stripping rather than strict, because listing cells mix
numbers with units, currency signs and annotations:

* integer: keep digits and ``-`` (``'12 (5)'`` → 125, ``'3-4'`` → NULL, ``'Rank #12'`` → 12);
* float: keep digits and ``.``, with a leading ``-`` kept (``'1-2.5'`` → 12.5, ``'1.2.3'`` → NULL);
* percent: as float, unscaled (``'53.8%'`` → 53.8);
* money: digits only, ignoring currency and decimal point (``'$1.5M'`` → 15).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaflow.functions.text import strip


def _cast_or_null(text: Column, dtype: str) -> Column:
    return F.when(text == "", F.lit(None).cast(dtype)).otherwise(text.try_cast(dtype))


def parse_int(c: Column) -> Column:
    """Digits and minus signs only, read as a whole number; NULL when that is not a number."""
    return _cast_or_null(F.regexp_replace(c, r"[^0-9-]", ""), "bigint")


def parse_float(c: Column) -> Column:
    """Digits and dots only, with a leading minus kept when the stripped text starts with one."""
    s = strip(c)
    digits = F.regexp_replace(s, r"[^0-9.]", "")
    signed = F.when(s.startswith("-"), F.concat(F.lit("-"), digits)).otherwise(digits)
    return _cast_or_null(signed, "double")


def parse_percent(c: Column) -> Column:
    """A percentage as a plain number on the 0–100 scale (the ``%`` sign is dropped)."""
    return parse_float(F.regexp_replace(c, "%", ""))


def parse_money(c: Column) -> Column:
    """Digits only, read as a whole number of currency units."""
    return _cast_or_null(F.regexp_replace(c, r"[^0-9]", ""), "bigint")


def split_count_percent(c: Column) -> tuple[Column, Column]:
    """Split a cell such as ``'7 (53.8%)'``, ``'53.8% (7)'``, ``'53.8%'`` or ``'7'``.

    Returns ``(count, percent)``. The percent is the number written right before ``%``; the count is
    the integer before an opening parenthesis, else a whole number in parentheses, else the leading
    integer of a cell without a percent sign.
    """
    s = strip(c)
    percent = F.regexp_extract(s, r"(-?[0-9]+(?:\.[0-9]+)?)\s*%", 1)
    before_paren = F.regexp_extract(s, r"(?<![0-9.])([0-9]+)\s*\(", 1)
    in_paren = F.regexp_extract(s, r"\(\s*([0-9]+)\s*\)", 1)
    leading = F.when(~s.contains("%"), F.regexp_extract(s, r"^([0-9]+)", 1)).otherwise(F.lit(""))
    count_text = F.coalesce(
        F.when(before_paren != "", before_paren),
        F.when(in_paren != "", in_paren),
        F.when(leading != "", leading),
    )
    return count_text.try_cast("bigint"), _cast_or_null(percent, "double")


def round_like_decimal(x: Column, places: int) -> Column:
    """Round a double the way decimal formatting does: half-even on its exact binary value.

    ``1/8`` → 0.12, ``1/40`` → 0.03, ``3/40`` → 0.07. Plain ``round`` rounds half-up on a decimal
    approximation and disagrees on such values.
    """
    return F.regexp_replace(F.format_number(x, places), ",", "").try_cast("double")


def safe_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded, only when both are set and the divisor is positive."""
    ok = numerator.isNotNull() & denominator.isNotNull() & (denominator > 0)
    return F.when(ok, round_like_decimal(numerator.cast("double") / denominator.cast("double"), places))


def win_rate(stated: Column, wins: Column, maps_played: Column) -> Column:
    """The stated win rate, or when it is NULL or 0, ``wins / maps * 100`` to one decimal."""
    derived = round_like_decimal(wins.cast("double") / maps_played.cast("double") * 100.0, 1)
    use_derived = (stated.isNull() | (stated == 0)) & maps_played.isNotNull() & (maps_played > 0)
    return F.when(use_derived, derived).otherwise(stated)

"""Generic text helpers used by the cleaning functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as stripped by ordinary "strip" semantics (tabs, no-break spaces,
# information separators...).
_SPACE = r"[\s\x{1c}-\x{1f}]"
_EDGE_SPACE = r"(?U)^" + _SPACE + r"+|" + _SPACE + r"+$"
# The same white space for the reference SQL (RE2 syntax): ASCII space, separators and controls.
SQL_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]"
SQL_EDGE_SPACE = "^" + SQL_SPACE + "+|" + SQL_SPACE + "+$"


def sql_strip(expr: str) -> str:
    """Reference-SQL counterpart of :func:`strip`."""
    return f"regexp_replace({expr}, '{SQL_EDGE_SPACE}', '', 'g')"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes blanks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Strip white space; empty text becomes NULL."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def nullif_empty(c: Column) -> Column:
    """``''`` becomes NULL (``regexp_extract`` returns ``''`` when nothing matches)."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def extract(c: Column, pattern: str, group: int = 1) -> Column:
    """First regex match group, NULL when there is no match."""
    return nullif_empty(F.regexp_extract(c, pattern, group))

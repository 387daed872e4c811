"""Choosing one row per key by an explicit order (first-wins and last-wins).

Choice is an aggregate, not a window: ``min_by`` over a struct of the ordering columns combines
partially on the map side, so a key with very many candidate rows never lands whole in one task,
and the result does not depend on input order or partitioning.

Rows that tie on the ordering are told apart by the whole row (Spark's struct order, NULL first), so
a replay or a different partitioning always picks the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(dtype: T.DataType) -> bool:
    """Whether Spark can compare values of ``dtype`` (maps and variants cannot be ordered)."""
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    return True


def _tie(df: DataFrame, rest: Sequence[str]) -> list[Column]:
    """The whole row as a last ordering field, when its columns can be compared."""
    if all(_orderable(df.schema[c].dataType) for c in rest):
        return [F.struct(*[F.col(c) for c in rest]).alias("_tie")]
    return []


def pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest (ascending, lexicographic).

    Pass negated values (see :func:`desc_time`) to prefer larger ones. All columns
    of ``df`` are kept, in their original order.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *_tie(df, rest))
    chosen = df.groupBy(*keys).agg(F.min_by(packed, ordering).alias("_row"))
    return chosen.select(*[F.col(k) for k in keys], *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def desc_time(c: Column) -> Column:
    """Sort key that puts later timestamps first."""
    return -F.unix_micros(c)


def asc_time(c: Column) -> Column:
    return F.unix_micros(c)


def seq(prefix: str = "") -> list[Column]:
    """Capture order of match batch rows: ``(fetched_at, page_url, ordinal)`` ascending."""
    return [F.col(f"{prefix}fetched_at"), F.col(f"{prefix}page_url"), F.col(f"{prefix}ordinal")]


def first_by_seq(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The earliest captured row per key."""
    return pick(df, keys, seq())


def last_by_seq(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest captured row per key."""
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    ordering = F.struct(*seq(), *_tie(df, rest))
    chosen = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row"))
    return chosen.select(*[F.col(k) for k in keys], *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)

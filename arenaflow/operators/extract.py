"""Element extraction from captured pages: the one Python step of the extraction jobs.

An *extractor* describes what to pull from a page: which elements are rows and which text or
attribute values each row carries. :func:`extract` runs it over a DataFrame of pages with
``mapInArrow`` (Arrow batches in and out, one parse per page) and returns one row per extracted
element with raw strings, string arrays and counts. All typing, validation and choice among captures
happens afterwards in native Spark expressions.

Two kinds of extractor exist:

* :class:`RecordSpec` – declarative: a row selector plus named :class:`Field` specs.
* :class:`PageFunction` – a small Python function for layouts a selector cannot describe (for
  example climbing from a link to its card); it returns the same kind of raw values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from arenaflow.operators import dom

STRING, STRINGS, COUNT = "string", "strings", "count"
_SPARK_TYPES = {STRING: StringType(), STRINGS: ArrayType(StringType()), COUNT: LongType()}
_ARROW_TYPES = {STRING: pa.string(), STRINGS: pa.list_(pa.string()), COUNT: pa.int64()}


@dataclass(frozen=True)
class Field:
    """One value of a row.

    ``selector`` is searched below the row (``None`` means the row element itself). ``attr`` names an
    attribute to read; without it the value is the element text (text nodes stripped and joined with
    no separator; empty is NULL). ``many`` returns every match as an array, ``count`` the number of
    matches. ``closest`` climbs from each match to its nearest ancestor-or-self matching that
    selector before reading (a match without one gives NULL in its place); ``scope`` chooses where to search: the ``row``, its ``section`` or the
    whole ``page``.
    """

    selector: str | None = None
    attr: str | None = None
    many: bool = False
    count: bool = False
    closest: str | None = None
    scope: str = "row"

    @property
    def kind(self) -> str:
        return COUNT if self.count else (STRINGS if self.many else STRING)


@dataclass(frozen=True)
class RecordSpec:
    """Rows are elements matching ``rows`` (in document order), searched inside each element matching
    ``sections`` or outside them (the section only serves fields of its own) and, when ``within`` is set, only inside the first
    element matching it. ``rows=None`` yields one row per page.
    """

    rows: str | None
    fields: dict[str, Field] = field(default_factory=dict)
    sections: str | None = None
    within: str | None = None

    @property
    def output(self) -> dict[str, str]:
        return {name: f.kind for name, f in self.fields.items()}

    def _value(self, f: Field, row: dom.Node, section: dom.Node, page: dom.Node):
        scope = {"row": row, "section": section, "page": page}[f.scope]
        if scope is None:
            return 0 if f.count else [] if f.many else None
        if f.selector is None:
            nodes = [scope]
        elif f.many or f.count:
            nodes = dom.select(scope, f.selector)
        else:
            one = dom.select_one(scope, f.selector)
            nodes = [one] if one is not None else []
        if f.closest:
            nodes = [dom.closest(n, f.closest) for n in nodes]
        if f.count:
            return sum(1 for n in nodes if n is not None)
        values = [None if n is None else (n.get(f.attr) if f.attr else n.text()) for n in nodes]
        if f.many:
            return values
        return values[0] if values else None

    def rows_of(self, page: dom.Node, url: str | None) -> Iterator[dict]:
        base = page
        if self.within:
            base = dom.select_one(page, self.within)
            if base is None:
                return
        sections = dom.select(base, self.sections) if self.sections else []
        if self.rows is None:
            found = [(section, section) for section in sections or [base]]
        else:
            found = [(row, self._section_of(row, sections, base)) for row in dom.select(base, self.rows)]
        for row, section in found:
            yield {name: self._value(f, row, section, page) for name, f in self.fields.items()}

    @staticmethod
    def _section_of(row: dom.Node, sections: list[dom.Node], base: dom.Node) -> dom.Node | None:
        """The innermost section around a row; None outside all of them, the whole page if there are none."""
        if not sections:
            return base
        inside = {id(s) for s in sections}
        while row is not None and id(row) not in inside:
            row = row.parent
        return row


@dataclass(frozen=True)
class PageParts:
    """Records of several kinds from one parse: ``part`` names a row's kind, fields of other kinds are NULL."""

    parts: dict[str, RecordSpec]

    @property
    def output(self) -> dict[str, str]:
        fields = {"part": STRING}
        for spec in self.parts.values():
            fields |= spec.output
        return fields

    def rows_of(self, page: dom.Node, url: str | None) -> Iterator[dict]:
        for part, spec in self.parts.items():
            for row in spec.rows_of(page, url):
                yield {"part": part} | row


@dataclass(frozen=True)
class PageFunction:
    """A Python row generator for one page layout: ``fn(page, url) -> iterable of dicts``."""

    fn: Callable[[dom.Node, str | None], Iterable[dict]]
    output: dict[str, str]

    def rows_of(self, page: dom.Node, url: str | None) -> Iterable[dict]:
        return self.fn(page, url)


def output_schema(extractor, input_schema: StructType, keep: tuple[str, ...]) -> StructType:
    base = [StructField(k, input_schema[k].dataType) for k in keep]
    extra = [StructField(n, _SPARK_TYPES[k]) for n, k in extractor.output.items()]
    return StructType(base + [StructField("ordinal", LongType())] + extra)


# HTML that a worker gets at a time, and that it reads before the rows found in it are handed on.
PIECE_BYTES = 1 << 20


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of pages cut to about ``PIECE_BYTES`` of HTML; a longer page stands alone."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.binary_length(batch.column("html")).to_pylist()):
            if i > start and size + (n or 0) > PIECE_BYTES:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        yield batch.slice(start)


def _batches(extractor, batches: Iterator[pa.RecordBatch], keep: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Rows of the pages in Arrow batches. Python values of one piece of a batch are held at a time, not of all its pages."""
    names = list(extractor.output)
    for batch in _pieces(batches):
        htmls = batch.column("html").to_pylist()
        urls = batch.column("url").to_pylist()
        source_index: list[int] = []
        ordinals: list[int] = []
        values: dict[str, list] = {n: [] for n in names}
        for i, html in enumerate(htmls):
            if html is None:
                continue
            page = dom.parse(html)
            for ordinal, row in enumerate(extractor.rows_of(page, urls[i])):
                source_index.append(i)
                ordinals.append(ordinal)
                for n in names:
                    values[n].append(row.get(n))
        take = pa.array(source_index, type=pa.int64())
        arrays = [batch.column(k).take(take) for k in keep]
        arrays.append(pa.array(ordinals, type=pa.int64()))
        arrays += [pa.array(values[n], type=_ARROW_TYPES[extractor.output[n]]) for n in names]
        yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["ordinal"] + names)


def extract(pages: DataFrame, extractor, keep: tuple[str, ...] = ("url", "fetched_at")) -> DataFrame:
    """One row per element the extractor yields from each page of ``pages``.

    ``pages`` needs ``url`` and ``html`` (and ``fetched_at`` when kept). Filter the pages before
    calling this: predicates and projections do not pass through the Python step. The output carries
    the kept page columns and ``ordinal``, the element's position among the page's rows.
    """
    from arenaflow.session import ship_package

    ship_package(pages.sparkSession)
    # By default a batch holds 10,000 pages, however long they are.
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PIECE_BYTES))
    schema = output_schema(extractor, pages.schema, keep)
    needed = sorted(set(keep) | {"url", "html"})

    def run(batches):
        return _batches(extractor, batches, keep)

    return pages.select(*needed).mapInArrow(run, schema)


def kept(records: DataFrame) -> DataFrame:
    """Records that pass their conditions. ``reason`` tells why one of the others is dropped."""
    return records.where(F.col("reason").isNull()).drop("reason")


def unless(condition: Column, reason: str) -> Column:
    """The reason where the condition doesn't hold or can't be told, else NULL."""
    return F.when(~F.coalesce(condition, F.lit(False)), F.lit(reason))

"""Shared text handling: batches of documents as one byte buffer, words as hashed spans.

Words are maximal runs of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). A batch of texts
is joined into one buffer with a line feed after each text, so that word and line boundaries, hashes and
counts come from a few numpy passes over the buffer instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.session import configure, ship_package

BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Letters and digits; bytes of non-ASCII characters count as letters.
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def prepare(spark: SparkSession) -> None:
    """Session settings and worker code for the Python steps: small Arrow batches bound worker memory."""
    configure(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = size = 0
        for i, n in enumerate(sizes.tolist()):
            if i > start and size + n > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if len(sizes) > start:
            yield batch.slice(start)


def map_texts(
    df: DataFrame, columns: list[Column], schema: str, fn: Callable[[pa.RecordBatch], pa.RecordBatch | dict | None]
) -> DataFrame:
    """Apply ``fn`` to slices of ``df`` (``columns``, one of them named ``text``) inside its partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            out = fn(part)
            if out is not None:
                yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pydict(out)

    return df.select(*columns).mapInArrow(run, schema)


def text_columns(id_column: str, text_column: str) -> list[Column]:
    """The id under the name ``doc_id`` and the text as bytes; null texts become empty."""
    return [F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")]


def raw(batch: pa.RecordBatch | pa.Table, column: str = "text") -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


class Texts:
    """A batch of texts in one buffer. ``start[i]:end[i]`` is text i; a line feed follows each text."""

    def __init__(self, texts: list[bytes | None], lower: bool = False):
        parts = [t or b"" for t in texts]
        joined = b"\n".join(parts) + b"\n"
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.end = np.cumsum(sizes + 1) - 1
        self.start = self.end - sizes
        self.n = len(parts)

    def of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each buffer position lies in."""
        return np.searchsorted(self.end, positions, "left")

    def words(self, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Start and end positions of all words, in order; ``letters_only`` takes runs of letters and digits."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[1:] = LETTER[self.data] if letters_only else ~SPACE[self.data]
        step = np.diff(inside)
        ends = np.flatnonzero(step == -1)
        return np.flatnonzero(step == 1), ends

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many positions of each text ``mask`` marks."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.end] - total[self.start]


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which ``span_hashes`` takes the hash of any span in constant time."""
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _tables(size)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=prefix[1:])
    return prefix, down


def span_hashes(table: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of the byte spans; equal spans have equal hashes wherever they stand."""
    prefix, down = table
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def ngrams(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the index of each run's first word."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words[:count].copy()
    for k in range(1, n):
        total = total * np.uint64(_BASE) + words[k : k + count]
    first = np.flatnonzero(text[:count] == text[n - 1 :])
    return mix(total[first]), first

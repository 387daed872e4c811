"""Passages of a text that repeat the same words over and over, found by seeds on diagonals.

A run is a stretch of words with a smallest period q (words q apart are equal) that holds at least ``COPIES``
periods and ``LEAST_WORDS`` words, and that no neighbouring word extends. Comparing a text with itself shifted by q
words, a run is a diagonal of at least ``(COPIES - 1) * q`` matches. So some k words in a row (a k-gram) are sure to
occur again exactly q words later.

Periods are searched in bands. In a band, k is the overlap that its shortest period guarantees, and its longest
period is k/2. A k-gram that occurs again after less than q words would have two periods, and then q were not the
smallest. So only neighbouring occurrences of a k-gram are compared, never all pairs of them. Each such pair seeds
an extension along its diagonal, unless the furthest word covered for its lag already includes it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arenaflow.llm import texts

COPIES = 4
LEAST_WORDS = 6
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Run(NamedTuple):
    """A repetitive stretch: number of its first word, length in words, smallest period."""

    start: int
    length: int
    period: int


def number_words(listed: list[list[bytes]]) -> np.ndarray:
    """One number for each word of all texts; only equal words of the same text share a number."""
    parts = [np.zeros(0, np.int64)]
    used = 0
    for words in listed:
        table: dict[bytes, int] = defaultdict(count(used).__next__)
        parts.append(np.fromiter(map(table.__getitem__, words), np.int64, len(words)))
        used += len(table)
    return np.concatenate(parts)


def bands() -> Iterator[tuple[int, int, int]]:
    """Lowest period, highest period and length of the k-gram that every run of these periods repeats."""
    low = 1
    while True:
        size = max(LEAST_WORDS - low, (COPIES - 1) * low)
        yield low, size // 2, size
        low = size // 2 + 1


class Grams:
    """Names of the k-grams of a row of words: equal names, equal k-grams; -1 where a k-gram occurs only once."""

    def __init__(self, words: np.ndarray):
        self.size = 1
        self.names = np.where(np.bincount(words, minlength=1)[words] > 1, words, -1)
        self.at = np.flatnonzero(self.names >= 0)

    def grow(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Name longer k-grams (at most twice as long) by two overlapping shorter ones.

        Returns the places of all k-grams that occur again, and the distance to the next occurrence.
        """
        shift = size - self.size
        at = self.at[self.at + shift < len(self.names)]
        at = at[self.names[at + shift] >= 0]
        keys = self.names[at] * np.int64(len(self.names)) + self.names[at + shift]
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        again = keys[1:] == keys[:-1]
        repeated = np.zeros(len(at), bool)
        repeated[:-1] |= again
        repeated[1:] |= again
        self.names = np.full(len(self.names), -1, np.int64)
        self.names[at[:1]] = 0
        self.names[at[1:]] = np.cumsum(~again)
        self.names[at[~repeated]] = -1
        self.at = np.sort(at[repeated])
        self.size = size
        return at[:-1][again], np.diff(at)[again]


def matches(words: np.ndarray, at: int, lag: int, back: bool = False) -> int:
    """How many words in a row, from ``at`` on (or before it), equal the word ``lag`` places later."""
    total, step = 0, 64
    while True:
        if back:
            low, high = max(0, at - total - step), at - total
        else:
            low, high = at + total, min(at + total + step, len(words) - lag)
        differ = np.flatnonzero(words[low:high] != words[low + lag : high + lag])
        if len(differ):
            return total + int(high - low - 1 - differ[-1] if back else differ[0])
        if high - low < step:
            return total + max(0, high - low)
        total, step = total + step, step * 2


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs among the words (as :func:`number_words` numbers them), by start, then period."""
    runs: list[Run] = []
    grams = Grams(words)
    for low, high, size in bands():
        while 2 * grams.size < size:
            grams.grow(2 * grams.size)
        at, lag = grams.grow(size)
        if not len(grams.at):  # no longer k-gram can occur again either
            return sorted(runs, key=lambda run: (run.start, run.period))
        near = (lag >= low) & (lag <= high)
        covered: dict[int, int] = {}
        order = np.lexsort((at[near], lag[near]))
        at, lag = at[near][order], lag[near][order]
        first = np.ones(len(at), bool)  # a seed right after another one lies on the same diagonal
        first[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)
        for start, period in zip(at[first].tolist(), lag[first].tolist()):
            if start < covered.get(period, 0):
                continue
            end = start + size + matches(words, start + size, period)
            covered[period] = end
            start -= matches(words, start, period, back=True)
            length = end + period - start
            if length >= max(LEAST_WORDS, COPIES * period):
                runs.append(Run(start, length, period))
    return sorted(runs)


def runs_by_text(listed: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words; word numbers count from the text's start."""
    ends = np.cumsum([len(words) for words in listed])
    out: list[list[Run]] = [[] for _ in listed]
    for start, length, period in find_runs(number_words(listed)):
        text = int(np.searchsorted(ends, start, "right"))
        out[text].append(Run(start - int(ends[text]) + len(listed[text]), length, period))
    return out


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by one space, without those that any run holds after its first period."""
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period : start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped)]
    return b" ".join(words)


def _apply(df: DataFrame, id_column: str, text_column: str, fields: str, of) -> DataFrame:
    """Apply ``of(words of each text, runs of each text)``, which returns columns, to slices of the texts."""
    texts.prepare(df.sparkSession)

    def run(batch: pa.RecordBatch) -> dict:
        listed = [text.split() for text in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id")} | of(listed, runs_by_text(listed))

    kind = df.schema[id_column].dataType.simpleString()
    return texts.map_texts(df, texts.text_columns(id_column, text_column), f"doc_id {kind}, {fields}", run)


def periodic_runs(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every text and the text without them: (doc_id, runs, collapsed).

    Words are ``[^\\x20\\x09-\\x0D]+``. Null, empty and blank texts have no runs and collapse to an empty text.
    Repeated rows are searched again; other columns are ignored.
    """
    return _apply(
        df, id_column, text_column, "runs array<struct<start:long,length:long,period:long>>, collapsed string",
        lambda listed, runs: {
            "runs": pa.array([[r._asdict() for r in found] for found in runs], RUNS),
            "collapsed": pa.array([collapse(w, r).decode() for w, r in zip(listed, runs)], pa.string()),
        },
    )


def strongest(runs: list[Run]) -> Run | None:
    """The run with the most periods; of equal ones the first, then the one with the shorter period."""
    return max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)


def run_digests(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Like :func:`periodic_runs`, with the number of runs, the strongest one, and digests of the long values.

    ``exponent_milli`` is a thousand times the number of periods in the strongest run, rounded down.
    """

    def digest(listed: list[list[bytes]], runs: list[list[Run]]) -> dict:
        best = [strongest(found) for found in runs]
        lines = ["".join([f"{r.start},{r.length},{r.period}\n" for r in found]).encode() for found in runs]
        collapsed = [collapse(w, r) for w, r in zip(listed, runs)]
        return {
            "n_runs": pa.array([len(found) for found in runs], pa.int64()),
            "start": pa.array([b and b.start for b in best], pa.int64()),
            "length": pa.array([b and b.length for b in best], pa.int64()),
            "period": pa.array([b and b.period for b in best], pa.int64()),
            "exponent_milli": pa.array([b and 1000 * b.length // b.period for b in best], pa.int64()),
            "runs_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in lines], pa.string()),
            "collapsed_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in collapsed], pa.string()),
        }

    return _apply(
        df, id_column, text_column,
        "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
        "collapsed_sha256 string", digest,
    )

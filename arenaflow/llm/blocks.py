"""Blocks of documents that ask questions about the whole corpus.

Some operators need, for each of very many keys of a text (byte contexts, words, passages), a value that depends on
all texts. One row per key would swamp a shuffle. Here documents are dealt into blocks of bounded size. A block
sends its distinct keys once, as packed arrays, to the owners of the key ranges (buckets). An owner sees each key
at most once per block, however common it is, and answers with one packed array per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BLOCK_BYTES = 12 << 20
ASKED = "block int, bucket int, keys binary, counts binary"


def block_count(docs: DataFrame, size: int = BLOCK_BYTES) -> int:
    """Blocks needed so that each holds about ``size`` bytes of text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // size))


def deal(docs: DataFrame, count: int) -> DataFrame:
    """Documents (doc_id, text, ...) with their block; the same row always falls into the same block."""
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
    return docs.withColumn("block", block).repartition(count, "block")


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as bytes. Differences are small, so their high bytes are left out where all are zero."""
    steps = np.diff(keys, prepend=np.uint64(0))
    width = max(1, -(-int(steps[1:].max(initial=0)).bit_length() // 8))
    body = steps.astype("<u8").view(np.uint8).reshape(-1, 8)[1:, :width]
    return bytes([width]) + keys[:1].astype("<u8").tobytes() + body.T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    if len(data) < 9:
        return np.zeros(0, np.uint64)
    width = data[0]
    body = np.frombuffer(data, np.uint8, offset=9).reshape(width, -1).T
    steps = np.zeros((len(body) + 1, 8), np.uint8)
    steps[0] = np.frombuffer(data, np.uint8, 8, 1)
    steps[1:, :width] = body
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def questions(block: int, buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray | None = None) -> pa.Table:
    """Rows that carry a block's distinct sorted keys to their buckets (one number per key)."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    parts = np.split(order, cuts[1:]) if len(order) else []
    return pa.table({
        "block": pa.array([block] * len(parts), pa.int32()),
        "bucket": pa.array([int(buckets[p[0]]) for p in parts], pa.int32()),
        "keys": pa.array([pack(keys[p]) for p in parts], pa.binary()),
        "counts": pa.array([b"" if counts is None else counts[p].astype(np.uint32).tobytes() for p in parts], pa.binary()),
    })


def merged(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All distinct keys of a bucket, the sum of their counts, and each row's places among them.

    Rows without counts count each key once.
    """
    keys = [unpack(k) for k in asked.column("keys").to_pylist()]
    counts = [np.frombuffer(c, np.uint32) if c else np.ones(len(k)) for k, c in zip(keys, asked.column("counts").to_pylist())]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, np.concatenate(counts), len(distinct))
    return distinct, sums, np.split(place, np.cumsum([len(k) for k in keys])[:-1])


def ask(dealt: DataFrame, fn: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Apply ``fn`` to each block of documents; it returns :func:`questions`."""
    return dealt.groupBy("block").applyInArrow(fn, ASKED)


class Values:
    """Values of 64-bit keys, found by direct addressing; keys that share a slot are searched for."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(10, int(len(keys)).bit_length() + 1))
        slots = self.slot(keys)
        self.keys = np.zeros(1 << int(64 - self.shift), np.uint64)
        self.values = np.zeros(len(self.keys), values.dtype)
        self.keys[slots], self.values[slots] = keys, values
        rest = np.flatnonzero(self.keys[slots] != keys)
        rest = rest[np.argsort(keys[rest])]
        self.rest, self.rest_values = keys[rest], values[rest]

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Values of keys, all of which must be known."""
        slots = self.slot(keys)
        out = self.values[slots]
        other = np.flatnonzero(self.keys[slots] != keys)
        if len(other):
            out[other] = self.rest_values[np.searchsorted(self.rest, keys[other])]
        return out




class Known:
    """A set of 64-bit keys with fast tests for many keys at once."""

    def __init__(self, keys: np.ndarray):
        self.table = Values(keys, np.zeros(len(keys), bool))

    def has(self, keys: np.ndarray) -> np.ndarray:
        table = self.table
        found = table.keys[table.slot(keys)] == keys
        if len(table.rest):
            other = np.flatnonzero(~found)
            at = np.minimum(np.searchsorted(table.rest, keys[other]), len(table.rest) - 1)
            found[other] = table.rest[at] == keys[other]
        return found

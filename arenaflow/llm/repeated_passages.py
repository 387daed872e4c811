"""Repeated passages: remove every byte covered by a long string that also starts somewhere else.

All suffixes of the corpus would have to be sorted to find strings of 200 bytes that occur twice. That order is
built in blocks, one bucket of suffixes at a time, with the help of a difference cover:

1. *Cover sample.* Positions whose remainder by 133 lies in a set of 12 residues are sampled in each text. The
   residues' differences take every value, so any two equal strings of 200 bytes have sampled positions at the same
   place within their first 133 bytes, followed by at least 68 equal bytes. Ranking the sample by its next 68 bytes
   shows which of its suffixes are tied with another one.
2. *Suffix buckets.* Only suffixes with a tied sample close behind their start can be tied over 200 bytes. They are
   dealt into buckets, each bucket is sorted by itself, and neighbours that agree in all 200 bytes are repeats.
   There are as many buckets as blocks of texts, so a bucket stays as small in a large corpus as in a small one.

Strings are ranked by 64-bit fingerprints, since removal asks for equality and not for alphabetical order. Texts
that occur several times as a whole send their suffixes once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from arenaflow.llm import blocks, texts

LENGTH = 200
PERIOD = 133
# A perfect difference set: the differences of these residues take each value below PERIOD.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
TIED = LENGTH - PERIOD + 1
FEWEST_BUCKETS = 64
BLOCK_BYTES = 6 << 20
SAMPLE_BITS = np.uint64(16)  # left out of a sample's fingerprint; a false tie only costs one more comparison
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
# What a bucket is about: the cover sample or the suffixes, whole texts, or marks on suffixes. Its number is
# ``KINDS * range + kind``.
STRINGS, TEXTS, MARKS = range(3)
KINDS = 3


class Part:
    """Some texts of a block, with fingerprints of any of their strings."""

    def __init__(self, batch: list[bytes]):
        self.texts = texts.Texts(batch)
        self.table = texts.rolling(self.texts.data)
        self.size = self.texts.end - self.texts.start

    def starts(self, length: int) -> np.ndarray:
        """Which positions start a string of ``length`` bytes within one text."""
        change = np.zeros(len(self.texts.data) + 1, np.int8)
        long = self.size >= length
        change[self.texts.start[long]] = 1
        change[self.texts.end[long] - length + 1] = -1
        return np.cumsum(change[:-1], dtype=np.int8) > 0

    def strings(self, at: np.ndarray, length: int) -> np.ndarray:
        return texts.span_hashes(self.table, at, at + length)

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the cover sample and the fingerprints of the bytes that follow."""
        at = np.flatnonzero(self.starts(TIED))
        at = at[_IN_COVER[(at - self.texts.start[self.texts.of(at)]) % PERIOD]]
        return at, self.strings(at, TIED) >> SAMPLE_BITS

    def whole(self) -> np.ndarray:
        """Fingerprints of whole texts."""
        return texts.span_hashes(self.table, self.texts.start, self.texts.end)


def parts(docs: pa.Table) -> list[tuple[pa.RecordBatch, Part]]:
    cut = texts.slices(iter(docs.combine_chunks().to_batches()), "text", 1 << 20)
    return ((piece, Part(piece.column("text").to_pylist())) for piece in cut)


def distinct(keys: list[np.ndarray], counts: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    every = np.concatenate(keys)
    if counts is None:
        return np.unique(every, return_counts=True)
    values, place = np.unique(every, return_inverse=True)
    return values, np.bincount(place, np.concatenate(counts), len(values))


def bucket_count(blocks_: int) -> int:
    """A power of two that grows with the number of blocks: a bucket then gets about as many keys as one block has."""
    return max(FEWEST_BUCKETS, 1 << (blocks_ - 1).bit_length())


def by_top_bits(keys: np.ndarray, buckets: int, bits: int = 64) -> np.ndarray:
    """A key's range, one of ``buckets``; the sorted keys of one range pack well."""
    return (keys >> np.uint64(bits + 1 - buckets.bit_length())).astype(np.int64)


def packed(df: DataFrame) -> DataFrame:
    """Compress each text before it is dealt into blocks, since the blocks are kept while the job runs."""
    def run(batch: pa.RecordBatch) -> dict:
        shrink = ZstdCompressor().compress
        return {"doc_id": batch.column("doc_id"), "text": pa.array([shrink(t) for t in texts.raw(batch)], pa.binary())}

    return texts.map_texts(df, [F.col("doc_id"), F.col("text")], df.schema, run)


def unpacked(docs: pa.Table) -> pa.Table:
    grow = ZstdDecompressor().decompress
    at = docs.column_names.index("text")
    return docs.set_column(at, "text", pa.array([grow(t) for t in texts.raw(docs)], pa.binary()))


def ask_sample(docs: pa.Table, buckets: int) -> pa.Table:
    """A block's cover sample and whole texts."""
    docs = unpacked(docs)
    samples, whole = [], []
    for _, part in parts(docs):
        samples.append(part.sample()[1])
        whole.append(part.whole()[part.size >= LENGTH])
    block = docs.column("block")[0].as_py()
    keys, n = distinct(samples)
    texts_, m = distinct(whole)
    return pa.concat_tables([
        blocks.questions(block, KINDS * by_top_bits(keys, buckets, 48) + STRINGS, keys, n),
        blocks.questions(block, KINDS * by_top_bits(texts_, buckets) + TEXTS, texts_, m),
    ])


def ties(asked: pa.Table) -> pa.Table:
    """Sort one bucket and tell each block which of its keys occur more than once.

    Of a text that several blocks hold, the first block is told with count 1 (it speaks for all), others with 0.
    """
    bucket = asked.column("bucket")[0].as_py()
    asked = asked.sort_by("block")
    keys, sums, places = blocks.merged(asked)
    tied = sums > 1
    spoken = np.zeros(len(keys), bool)
    out = []
    for block, place in zip(asked.column("block").to_pylist(), places):
        own = np.sort(place[tied[place]])
        out.append(blocks.questions(block, np.full(len(own), bucket), keys[own], (~spoken[own]).astype(np.uint32)))
        spoken[own] = True
    return pa.concat_tables(out)


def told(answers: pa.Table, kind: int, counts: bool = False) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """The keys in answers from the buckets of one kind."""
    own = answers.filter(pa.array(answers.column("bucket").to_numpy() % KINDS == kind))
    keys = np.concatenate([np.zeros(0, np.uint64), *map(blocks.unpack, own.column("keys").to_pylist())])
    if not counts:
        return keys
    return keys, np.concatenate([np.zeros(0, np.uint32), *[np.frombuffer(c, np.uint32) for c in own.column("counts").to_pylist()]])


class Suffixes:
    """A block's suffixes that may be tied over the full length, found from its own texts and tied samples.

    The same block and answers always give the same ``keys``, so an owner can answer with one bit per key.
    """

    def __init__(self, docs: pa.Table, answers: pa.Table):
        tied = blocks.Known(told(answers, STRINGS))
        repeated, speaks = told(answers, TEXTS, counts=True)
        copies, silent = blocks.Known(repeated), set(repeated[speaks == 0].tolist())
        self.parts, weights = [], []
        for piece, part in parts(docs):
            # A suffix may be tied if one of the PERIOD positions from its start on is a tied sample.
            at, sample = part.sample()
            change = np.zeros(len(part.texts.data) + PERIOD + 1, np.int32)
            hits = at[tied.has(sample)]
            np.add.at(change, hits + 1, 1)
            np.add.at(change, hits + PERIOD + 1, -1)
            near = np.cumsum(change)[PERIOD:][: len(part.texts.data)] > 0
            # Copies of a text are silent but for one, which counts twice.
            whole = part.whole()
            copy = copies.has(whole) & (part.size >= LENGTH)
            weight = np.ones(len(whole), np.int64)
            for i in np.flatnonzero(copy):
                weight[i] = 0 if int(whole[i]) in silent else 2
                silent.add(int(whole[i]))
            start = np.flatnonzero(near & part.starts(LENGTH))
            weight = weight[part.texts.of(start)]
            start, weight = start[weight > 0], weight[weight > 0]
            self.parts.append((piece, part.texts, copy, start, part.strings(start, LENGTH)))
            weights.append(weight)
        self.keys, self.counts = distinct([p[4] for p in self.parts], weights)


def ask_suffixes(docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """The fingerprints of a block's open suffixes, for their buckets."""
    docs = unpacked(docs)
    found = Suffixes(docs, answers)
    bucket = KINDS * by_top_bits(found.keys, buckets) + STRINGS
    return blocks.questions(docs.column("block")[0].as_py(), bucket, found.keys, found.counts)


def repeats(asked: pa.Table) -> pa.Table:
    """Sort one bucket of suffixes and mark, with one bit for each key asked, which occur more than once."""
    _, sums, places = blocks.merged(asked)
    marks = [np.packbits(sums[place] > 1).tobytes() for place in places]
    bucket = pa.array([asked.column("bucket")[0].as_py() + MARKS - STRINGS] * len(marks), pa.int32())
    none = pa.array([b""] * len(marks), pa.binary())
    return pa.table({"block": asked.column("block"), "bucket": bucket, "keys": pa.array(marks, pa.binary()), "counts": none})


def remove(docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """What stays of each text of a block once all repeated strings are taken out."""
    found = Suffixes(unpacked(docs), answers)
    marks = dict(zip(answers.column("bucket").to_pylist(), answers.column("keys").to_pylist()))
    sizes = np.bincount(by_top_bits(found.keys, buckets))
    bits = [np.unpackbits(np.frombuffer(marks[KINDS * i + MARKS], np.uint8), count=n) for i, n in enumerate(sizes) if n]
    repeated = found.keys[np.concatenate([np.zeros(0, np.uint8), *bits]) > 0]
    known = blocks.Known(repeated)
    out = []
    for piece, text, copy, starts, keys in found.parts:
        starts = starts[known.has(keys)]
        change = np.zeros(len(text.data) + 1, np.int32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + LENGTH, -1)
        np.add.at(change, text.start[copy], 1)
        np.add.at(change, text.end[copy], -1)
        gone = np.cumsum(change[:-1]) > 0
        runs = gone & ~np.concatenate(([False], gone[:-1]))
        kept = ~gone
        out.append(pa.table({
            "doc_id": piece.column("doc_id"), "n_bytes": text.end - text.start,
            "n_removed": text.per_text(gone), "n_spans": text.per_text(runs),
            "kept": pa.array([text.data[a:b][kept[a:b]].tobytes() for a, b in zip(text.start, text.end)], pa.binary()),
        }))
    return pa.concat_tables(out)


def remove_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: (doc_id, n_bytes, n_removed, n_spans, kept).

    Texts are taken as UTF-8 bytes, and strings never cross texts. A byte goes if any string of 200 bytes over it
    also starts at another place, in the same text or another one, overlaps included; this is judged on the input.
    ``n_spans`` counts the removed runs and ``kept`` holds the remaining bytes. Null and short texts stay as they
    are. Of a text that occurs several times, every copy goes. Other columns are ignored.
    """
    texts.prepare(df.sparkSession)
    docs = df.select(*texts.text_columns(id_column, text_column))
    count = blocks.block_count(docs, BLOCK_BYTES)
    buckets = bucket_count(count)
    dealt = blocks.deal(packed(docs), count)
    kind = df.schema[id_column].dataType.simpleString()
    by_block = dealt.groupBy("block")
    sample = blocks.ask(dealt, lambda d: ask_sample(d, buckets)).groupBy("bucket").applyInArrow(ties, blocks.ASKED)
    suffixes = by_block.cogroup(sample.groupBy("block")).applyInArrow(lambda d, a: ask_suffixes(d, a, buckets), blocks.ASKED)
    marks = suffixes.groupBy("bucket").applyInArrow(repeats, blocks.ASKED)
    return by_block.cogroup(sample.unionAll(marks).groupBy("block")).applyInArrow(
        lambda d, a: remove(d, a, buckets), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, with a digest of what stays."""
    cleaned = remove_repeats(texts.read_documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

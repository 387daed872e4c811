"""Token ids of a corpus in compressed files that answer questions without being unpacked.

Texts are encoded in order of their ids and dealt into shards of about ``SHARD_TOKENS`` ids. Each shard is one
Parquet file with one row, which holds a wavelet matrix: one bit-plane for each binary digit of the ids, from the
highest down. Below a plane, ids are stably sorted by its bit: zeros first, then ones. With the number of ones before
every block of a plane (the rank directory), a reader finds any id, counts a token, or lists where it occurs by
following bits through the planes. The cost depends on the number of planes and hits, not on the shard's length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm import texts
from arenaflow.session import new_run_folder

SHARD_TOKENS = 1 << 21
TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level tokenizer files cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 64  # bytes of a plane between two entries of its rank directory


class Plane:
    """One row of bits with rank and select. Bits fill each byte from its lowest digit."""

    def __init__(self, packed: np.ndarray, ranks: np.ndarray, size: int):
        self.packed, self.ranks, self.size = packed, ranks, size
        self.zeros = size - int(ranks[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(bits, bitorder="little")
        packed = np.concatenate((packed, np.zeros(-len(packed) % BLOCK, np.uint8)))
        ones = np.bitwise_count(packed).reshape(-1, BLOCK).sum(1, dtype=np.uint32)
        return cls(packed, np.concatenate(([0], np.cumsum(ones))).astype(np.uint32), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    def bit(self, at: np.ndarray) -> np.ndarray:
        return (self.packed[at >> 3] >> (at & 7).astype(np.uint8)) & 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many ones stand before each place."""
        block = at // (8 * BLOCK)
        inside = at - block * 8 * BLOCK
        size = np.clip(inside[:, None] - 8 * np.arange(BLOCK), 0, 8)
        rows = np.concatenate((self.packed, np.zeros(BLOCK, np.uint8))).reshape(-1, BLOCK)[block]
        return self.ranks[block] + np.bitwise_count(rows & ((1 << size) - 1).astype(np.uint8)).sum(1, dtype=np.int64)

    def select(self, nth: np.ndarray, one: bool) -> np.ndarray:
        """The place of the nth one (or zero), counted from 0."""
        before = self.ranks.astype(np.int64)
        if not one:
            before = np.arange(len(before)) * 8 * BLOCK - before
        block = np.searchsorted(before, nth, "right") - 1
        bits = np.unpackbits(self.packed.reshape(-1, BLOCK)[block], axis=1, bitorder="little") == one
        inside = np.cumsum(bits, axis=1) > (nth - before[block])[:, None]
        return block * 8 * BLOCK + inside.argmax(1)


class WaveletMatrix:
    """A row of ids, stored as bit-planes."""

    def __init__(self, planes: list[Plane], size: int):
        self.planes, self.size = planes, size

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for digit in reversed(range(width)):
            ones = (rest & rest.dtype.type(1 << digit)) != 0
            planes.append(Plane.of(ones))
            rest = np.concatenate((rest[np.flatnonzero(~ones)], rest[np.flatnonzero(ones)]))
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """All ids, read from the lowest plane up."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, plane in enumerate(reversed(self.planes)):
            ones = plane.bits()
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[: plane.zeros]
            above[np.flatnonzero(ones)] = out[plane.zeros :] | out.dtype.type(1 << digit)
            out = above
        return out.astype(np.uint32)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        out = np.zeros(len(at), np.uint32)
        for plane in self.planes:
            bit, ones = plane.bit(at), plane.rank(at)
            out = out << 1 | bit
            at = np.where(bit, plane.zeros + ones, at - ones)
        return out

    def span(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences between two places stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        ends = np.array([start, end])
        for digit, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.rank(ends)
            ends = plane.zeros + ones if token >> digit & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often the token occurs between two places."""
        low, high = self.span(token, start, self.size if end is None else end)
        return high - low

    def places(self, token: int) -> np.ndarray:
        """All places of the token, in order."""
        at = np.arange(*self.span(token, 0, self.size))
        for digit, plane in enumerate(reversed(self.planes)):
            at = plane.select(at - plane.zeros, True) if token >> digit & 1 else plane.select(at, False)
        return at

    def to_bytes(self) -> tuple[bytes, bytes]:
        """The planes and their rank directories."""
        return b"".join([p.packed.tobytes() for p in self.planes]), b"".join([p.ranks.tobytes() for p in self.planes])

    @classmethod
    def from_bytes(cls, planes: bytes, ranks: bytes, size: int) -> WaveletMatrix:
        blocks = -(-size // (8 * BLOCK))
        packed = np.frombuffer(planes, np.uint8).reshape(-1, blocks * BLOCK) if size else [np.zeros(0, np.uint8)]
        before = np.frombuffer(ranks, np.uint32).reshape(-1, blocks + 1)
        return cls([Plane(p, r, size) for p, r in zip(packed, before)], size)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's text; ``path`` defaults to the 50k byte vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def encoder(tokenizer: str):
    """An encoder that gives the ids of a byte-level BPE tokenizer file (its JSON text), several times faster.

    Strings of the file's special tokens in a text get their ids, as the file's own library does by default.
    """
    import tiktoken
    from tokenizers import Tokenizer

    model = json.loads(tokenizer)["model"]
    special = {t.content: i for i, t in Tokenizer.from_str(tokenizer).get_added_tokens_decoder().items()}
    # Byte-level files write printable bytes as themselves and all others, in order, from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = plain + [b for b in range(256) if b not in plain]
    value = {chr(b if i < len(plain) else 256 + i - len(plain)): b for i, b in enumerate(letters)}
    ranks = {bytes(map(value.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if sorted(joined, key=model["vocab"].__getitem__) != joined:
        raise ValueError("merges are not in the order of their ids; this tokenizer file can't be read as ranks")
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def write_shards(
    df: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every text, append ``end_id``, and write the ids in order of the documents' ids to a new folder.

    Null and empty texts consist of the end id only. Rows without an id come first; rows that share an id are ordered
    by a hash of their text. Other columns are ignored. A text longer than a shard has a shard of its own.
    """
    texts.prepare(df.sparkSession)
    order = ["doc_id", "tie"]
    ordered = df.select(*texts.text_columns(id_column, text_column)).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = pa.int64() if dict(ordered.dtypes)["doc_id"] != "string" else pa.string()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        number = before = 0
        ids: list = []
        parts: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            tokens = np.concatenate(parts)
            planes, ranks = WaveletMatrix.of(tokens).to_bytes()
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                "before": pa.array([before], pa.int64()), "n_tokens": pa.array([len(tokens)], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(kind)),
                "ends": pa.array([np.cumsum([len(p) for p in parts])], pa.list_(pa.int64())),
                "planes": pa.array([planes], pa.binary()), "ranks": pa.array([ranks], pa.binary()),
            })

        size = 0
        for batch in texts.slices(batches, "text"):
            part = batch.column("part")[0].as_py()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = np.append(encode.encode_to_numpy(text.decode(), allowed_special="all"), np.uint32(end_id))
                if parts and size + len(tokens) > shard_tokens:
                    yield shard()
                    number, before, ids, parts, size = number + 1, before + size, [], [], 0
                ids.append(doc_id)
                parts.append(tokens)
                size += len(tokens)
        if parts:
            yield shard()

    doc_type = "string" if kind == pa.string() else "long"
    schema = (
        f"part int, number int, before long, n_tokens long, doc_ids array<{doc_type}>, ends array<long>, "
        "planes binary, ranks binary"
    )
    made = ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(shards, schema)
    made.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start``, the number of ids in all shards before each one."""
    texts.prepare(spark)
    shards = spark.read.parquet(path)
    # One short row for each task that wrote, so it is safe to broadcast; the shards themselves stay where they are.
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return shards.join(F.broadcast(sizes), "part").withColumn("start", F.col("start") + F.col("before"))


def _map_shards(shards: DataFrame, fields: str, of) -> DataFrame:
    """Apply ``of(wavelet matrix, ends of the documents, row)``, which returns columns, to every shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                planes, ranks, size = (row.column(c)[0].as_py() for c in ("planes", "ranks", "n_tokens"))
                ends = row.column("ends")[0].values.to_numpy()
                yield pa.RecordBatch.from_pydict(of(WaveletMatrix.from_bytes(planes, ranks, size), ends, row))

    return shards.mapInArrow(run, fields)


def _id_type(shards: DataFrame) -> str:
    return shards.schema["doc_ids"].dataType.elementType.simpleString()


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read from its shard: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it; the checksum is taken over little-endian 32-bit ids.
    """
    shards = read_shards(spark, path)

    def digest(matrix: WaveletMatrix, ends: np.ndarray, row: pa.RecordBatch) -> dict:
        data = memoryview(matrix.ids().astype("<u4").tobytes())
        starts = np.concatenate(([0], ends[:-1]))
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
        return {
            "doc_id": row.column("doc_ids")[0].values, "start": pa.array(starts + row.column("start")[0].as_py()),
            "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(sums, pa.int64()),
        }

    return _map_shards(shards, f"doc_id {_id_type(shards)}, start long, n_tokens long, ids_crc32 long", digest)


def token_totals(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of some tokens occurs in the corpus, counted by rank: (token, n)."""

    def total(matrix: WaveletMatrix, ends: np.ndarray, row: pa.RecordBatch) -> dict:
        return {"token": pa.array(tokens, pa.int64()), "n": pa.array([matrix.count(t) for t in tokens], pa.int64())}

    counted = _map_shards(read_shards(spark, path), "token long, n long", total)
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token, found by select: (doc_id, place), with places counted from the document's start."""
    shards = read_shards(spark, path)

    def find(matrix: WaveletMatrix, ends: np.ndarray, row: pa.RecordBatch) -> dict:
        places = matrix.places(token)
        doc = np.searchsorted(ends, places, "right")
        return {
            "doc_id": row.column("doc_ids")[0].values.take(pa.array(doc)),
            "place": pa.array(places - np.concatenate(([0], ends))[doc], pa.int64()),
        }

    return _map_shards(shards, f"doc_id {_id_type(shards)}, place long", find)


def token_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, each closed by id 2, and read every document's place and checksum back."""
    path = new_run_folder(spark, "token_shards")
    write_shards(texts.read_documents(spark, folder), path, read_tokenizer(), end_id=2)
    return document_digests(spark, path)

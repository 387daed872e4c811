"""Language-model scores of documents: context-tree weighting over bytes, with word counts as a baseline.

A text is modelled as its lower-case words with a space after each, and an end mark. Every byte is predicted from
the five bytes before it (see :mod:`context_trees`), so scores are proper log probabilities and unseen words cost
what their spelling costs.

Training and scoring each read the texts once. Blocks of documents send their distinct byte contexts and words to
bucket owners. These sum the training counts, build the tree of their contexts, and send probabilities back. What
is gathered from the corpus is its distinct contexts and words; the one table that every task holds is the top of
the tree, at most 256 contexts of 255 nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import blocks, texts
from arenaflow.llm.context_trees import Nodes, log_estimate, mix_depths, weigh
from arenaflow.session import new_run_folder

DEPTH = 5
TOP = 2  # depths 0 and 1 are shared by all buckets; a bucket holds whole trees from depth 2 on
BUCKETS = 64  # for contexts, and as many again for words
HELD_OUT = (7, 2)  # documents whose id's checksum leaves this remainder are not learnt from
PART = 2 << 20
END = b"\n"


def held_out(id_column: str = "doc_id") -> Column:
    """Documents kept from learning."""
    parts, rest = HELD_OUT
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == rest, F.lit(False))


class Stream:
    """The modelled bytes of some texts, with the gram at each byte and the hash of each word and end mark."""

    def __init__(self, batch: list[bytes]):
        lead = b" " * DEPTH
        words = [t.lower().split() for t in batch]
        parts = [lead + b" ".join([*w, END]) for w in words]
        data = np.frombuffer(b"".join(parts), np.uint8)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes)
        wide = data.astype(np.uint64)
        grams = np.zeros(len(data) - DEPTH, np.uint64)
        for k in range(DEPTH + 1):
            grams = grams << np.uint64(8) | wide[k : len(wide) - DEPTH + k]
        modelled = np.ones(len(grams), bool)
        for k in range(DEPTH):  # grams that begin in the text before
            modelled[ends[:-1] - DEPTH + k] = False
        self.grams = grams[modelled]
        self.gram_cuts = np.cumsum(sizes - DEPTH)
        # An end mark is a word of its own: a line feed never occurs inside a word.
        inside = np.concatenate(([False], data != 32, [False]))
        starts, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        self.words = texts.span_hashes(texts.rolling(data), starts, stops)
        self.word_cuts = np.cumsum(np.fromiter((len(w) + 1 for w in words), np.int64, len(words)))


def streams(table: pa.Table) -> list[tuple[pa.RecordBatch, Stream]]:
    """A block in parts of a few megabytes, which keeps the arrays of one part small."""
    parts = texts.slices(iter(table.combine_chunks().to_batches()), "text", PART)
    return ((part, Stream(part.column("text").to_pylist())) for part in parts)


def bucket_of_gram(grams: np.ndarray) -> np.ndarray:
    """All contexts that end in the same two bytes share a bucket, so it holds their whole tree."""
    return (texts.mix((grams >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_of_word(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS


def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts over several parts."""
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys))


def count_block(table: pa.Table) -> pa.Table:
    """A block's distinct grams and words with their training counts; those of held-out texts count zero."""
    grams, words = [], []
    for part, stream in streams(table):
        learnt = ~part.column("held_out").to_numpy(zero_copy_only=False)
        for values, cuts, out in ((stream.grams, stream.gram_cuts, grams), (stream.words, stream.word_cuts, words)):
            weight = np.repeat(learnt, np.diff(cuts, prepend=0))
            for use in (weight, ~weight):
                keys, n = np.unique(values[use], return_counts=True)
                out.append((keys, n * float(use is weight)))
    block = table.column("block")[0].as_py()
    keys, n = counted(grams)
    other, m = counted(words)
    return pa.concat_tables([
        blocks.questions(block, bucket_of_gram(keys), keys, n), blocks.questions(block, bucket_of_word(other), other, m)
    ])


def grow(asked: pa.Table) -> pa.Table:
    """The tree of one bucket: bit probabilities of its grams from depth 2 on, and its nodes at depth 2.

    For a bucket of words: their counts.
    """
    keys, counts, _ = blocks.merged(asked)
    bucket = asked.column("bucket")[0].as_py()
    if bucket >= BUCKETS:
        nodes, values = np.array([[0, counts.sum(), (counts > 0).sum(), 0]], float), counts
    else:
        values, found = mix_depths(keys, counts, DEPTH, TOP)
        # Depth-1 nodes below the root: drop the older context byte, keep the newer one and the leading bits.
        parent, place = np.unique(found.key & np.uint64(0xFFFF), return_inverse=True)
        sums = [np.bincount(place, x, len(parent)) for x in (found.zeros, found.ones, found.weighted)]
        nodes = np.stack([parent.astype(float), *sums], 1)
    return pa.table({
        "bucket": pa.array([bucket], pa.int32()), "keys": [blocks.pack(keys)],
        "values": [values.astype(np.float32 if bucket < BUCKETS else np.float64).tobytes()],
        "nodes": pa.array([nodes.tolist()], pa.list_(pa.list_(pa.float64()))),
    })


class Top:
    """Depths 0 and 1 of the tree: for each node its estimate of a one, and its share against deeper nodes."""

    def __init__(self, nodes: np.ndarray):
        self.one, self.share = [], []
        below = Nodes(nodes[:, 0].astype(np.int64), *nodes[:, 1:].T)
        for size in (1 << 16, 1 << 8):
            key = below.key & (size - 1)
            zeros, ones, deeper = (np.bincount(key, x, size) for x in below[1:])
            weighted, share = weigh(log_estimate(zeros, ones), deeper)
            self.one.append((ones + 0.5) / (zeros + ones + 1))
            self.share.append(np.where(zeros + ones > 0, share, 1))
            below = Nodes(np.arange(size), zeros, ones, weighted)

    def log10(self, grams: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last byte, given its bits' probabilities from depth 2 on."""
        total = np.zeros(len(grams))
        for bit in range(8):
            one = (grams >> np.uint64(7 - bit)) & np.uint64(1) == 1
            p = chance[:, bit].astype(float)
            node = (grams & np.uint64(0xFF00) | (grams & np.uint64(255)) >> np.uint64(8 - bit) | np.uint64(1 << bit)).astype(np.int64)
            for estimate, share, at in zip(self.one, self.share, (node, node & 255)):
                p = share[at] * np.where(one, estimate[at], 1 - estimate[at]) + (1 - share[at]) * p
            total += np.log10(p)
        return total


def answer(asked: pa.Table, grown: pa.Table, top: Top) -> pa.Table:
    """Send each block the values of the keys it asked for: log probabilities of grams, counts of words."""
    keys = blocks.unpack(grown.column("keys")[0].as_py())
    bucket, raw = grown.column("bucket")[0].as_py(), grown.column("values")[0].as_py()
    if bucket < BUCKETS:
        values = top.log10(keys, np.frombuffer(raw, np.float32).reshape(-1, 8))
    else:
        values = np.frombuffer(raw)
    own = [values[np.searchsorted(keys, blocks.unpack(k))].astype(np.float64) for k in asked.column("keys").to_pylist()]
    return pa.table({
        "block": asked.column("block"), "bucket": asked.column("bucket"), "keys": asked.column("keys"),
        "values": pa.array([v.astype(np.float32 if bucket < BUCKETS else np.float64).tobytes() for v in own], pa.binary()),
    })


def score_block(docs: pa.Table, answers: pa.Table, tokens: float, distinct: float) -> pa.Table:
    """Scores of a block's documents from the values of its grams and words."""
    tables = {}
    for grams in (True, False):
        own = answers.filter(pa.array((answers.column("bucket").to_numpy() < BUCKETS) == grams))
        keys = np.concatenate([blocks.unpack(k) for k in own.column("keys").to_pylist()])
        kind = np.float32 if grams else np.float64
        values = np.concatenate([np.frombuffer(v, kind) for v in own.column("values").to_pylist()])
        tables[grams] = blocks.Values(keys, values)
    out = []
    for part, stream in streams(docs):
        def sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, np.concatenate(([0], cuts[:-1])))

        counts = tables[False][stream.words]
        out.append(pa.table({
            "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
            "n_tokens": np.diff(stream.word_cuts, prepend=0),
            "n_known": sums((counts > 0).astype(np.int64), stream.word_cuts),
            "train_tokens": np.full(part.num_rows, int(tokens)),
            "base_score": sums(np.log10((counts + 1) / (tokens + distinct + 1)), stream.word_cuts),
            "score": sums(tables[True][stream.grams].astype(np.float64), stream.gram_cuts),
            "n_bytes": np.diff(stream.gram_cuts, prepend=0),
        }))
    return pa.concat_tables(out)


def score_texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on all documents that are not held out, and score every one.

    Returns one row per input row: doc_id, held_out, n_tokens (words and the end), n_known (those seen in
    training), train_tokens, base_score (log10 probability by smoothed word counts), score (by the context
    trees), n_bytes and bits_per_byte (the code length). A null or empty text is its end mark alone. Repeated
    rows count and are scored each time. An empty table gives no rows; other columns are ignored.
    """
    spark = df.sparkSession
    texts.prepare(spark)
    folder = new_run_folder(spark, "language-model")
    docs = df.select(*texts.text_columns(id_column, text_column), held_out(id_column).alias("held_out"))
    dealt = blocks.deal(docs, blocks.block_count(docs))
    blocks.ask(dealt, count_block).write.parquet(f"{folder}/asked.parquet")
    asked = spark.read.parquet(f"{folder}/asked.parquet")

    schema = "bucket int, keys binary, values binary, nodes array<array<double>>"
    asked.groupBy("bucket").applyInArrow(grow, schema).write.parquet(f"{folder}/grown.parquet")
    grown = spark.read.parquet(f"{folder}/grown.parquet")
    nodes = grown.select((F.col("bucket") < BUCKETS).alias("grams"), F.explode("nodes").alias("n"))
    nodes = nodes.groupBy("grams", F.col("n")[0].alias("key")).agg(*[F.sum(F.col("n")[i]).alias(f"v{i}") for i in (1, 2, 3)])
    rows = nodes.collect()  # at most 256 contexts of 255 nodes, and one row of word totals
    tokens, distinct = next(((r.v1, r.v2) for r in rows if not r.grams), (0, 0))
    top = Top(np.array([r[1:] for r in rows if r.grams]).reshape(-1, 4))

    owners = grown.select("bucket", "keys", "values").groupBy("bucket")
    answers = asked.groupBy("bucket").cogroup(owners).applyInArrow(
        lambda a, g: answer(a, g, top), "block int, bucket int, keys binary, values binary"
    )
    kind = df.schema[id_column].dataType.simpleString()
    fields = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long"
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda d, a: score_block(d, a, tokens, distinct), f"doc_id {kind}, {fields}"
    )
    return scored.withColumn("bits_per_byte", -F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes"))


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents."""
    return score_texts(texts.read_documents(spark, folder))

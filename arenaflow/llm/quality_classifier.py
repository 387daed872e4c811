"""Quality classifier: logistic regression over hashed word n-grams, fitted by follow-the-regularised-leader.

A text is cut into words: runs of letters and digits, and runs of other signs, each on its own. Its single
words and pairs of neighbours are hashed into a fixed number of weights. Two equal neighbours are hashed as
one shared "same word again" pair, so that stuttering text is recognised whatever word it repeats. A score is
the sparse dot product of a text's n-gram shares with the weights.

The weights are fitted on a bounded sample of labelled documents, so neither the fitting task nor the model
grows with the corpus. Scoring reads every text in place, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts

BITS = 18
SAMPLE = 12_000  # labelled documents that a model is fitted on, at most
EPOCHS = 5
THRESHOLD = 0.3
# Learning rate and regularisation of the leader: step size, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.5
HOLD_OUT = 5

_KIND = np.where(texts.SPACE, 2, texts.LETTER)  # 0: sign, 1: letter or digit, 2: white space
_SAME = np.uint64(0x5EED5EED5EED5EED)


def features(batch: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of a batch: text number, weight number and value, one entry for each distinct n-gram.

    Values are the n-gram's count, scaled so that each text has unit length. An empty text has no
    entries; its score is the bias.
    """
    t = texts.Texts(batch)
    kind = _KIND[t.data]
    edge = np.flatnonzero(np.diff(kind, prepend=2, append=2))
    starts, ends = edge[:-1], edge[1:]
    inside = kind[starts] != 2
    starts, ends = starts[inside], ends[inside]
    owner = t.of(starts)
    words = texts.span_hashes(texts.rolling(t.data), starts, ends)
    pairs, first = texts.ngrams(words, owner, 2)
    pairs[words[first] == words[first + 1]] = _SAME
    grams = np.concatenate([words, pairs]) >> np.uint64(64 - BITS)
    keys = (np.concatenate([owner, owner[first]]) << BITS) | grams.astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    rows, columns = keys >> BITS, keys & ((1 << BITS) - 1)
    length = np.sqrt(np.maximum(np.bincount(rows, counts.astype(float) ** 2, minlength=t.n), 1))
    return rows, columns, counts / length[rows]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Leader:
    """Follow-the-regularised-leader state: gradients ``z``, squared gradients ``n``; the last slot is the bias."""

    def __init__(self):
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The minimiser of the regularised sum of gradients so far; small sums give exact zeros."""
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, columns: np.ndarray, values: np.ndarray, label: int) -> None:
        """One step on one text."""
        w = self.weights(columns)
        gradient = (sigmoid(w @ values) - label) * values
        square = gradient * gradient
        n = self.n[columns]
        self.z[columns] += gradient - (np.sqrt(n + square) - np.sqrt(n)) / ALPHA * w
        self.n[columns] = n + square


def fit(batch: list[bytes | None], labels: list[int], epochs: int = EPOCHS) -> np.ndarray:
    """Weights of the n-grams and, last, the bias; texts are learnt in the given order, ``epochs`` times."""
    rows = []
    for i in range(0, len(batch), 500):
        part = batch[i : i + 500]
        owner, columns, values = features(part)
        cuts = np.searchsorted(owner, np.arange(len(part) + 1))
        rows += [
            (np.append(columns[a:b], 1 << BITS), np.append(values[a:b], 1.0)) for a, b in zip(cuts[:-1], cuts[1:])
        ]
    leader = Leader()
    for _ in range(epochs):
        for (columns, values), label in zip(rows, labels):
            leader.learn(columns, values, label)
    return leader.weights()


def held_out(id_column: str = "doc_id", parts: int = HOLD_OUT) -> Column:
    """Documents kept from learning, so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == 0, F.lit(False))


def sampled(marks: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """At most ``sample`` of the marked documents (doc_id, label), chosen by a hash of their id."""
    order = F.xxhash64("doc_id")
    return marks.where("label is not null").withColumn("order", order).orderBy("order", "doc_id").limit(sample)


def train(docs: DataFrame, chosen: DataFrame) -> np.ndarray:
    """Fit a model on the texts of the ``chosen`` documents (see :func:`sampled`), in the order of the sample.

    The sample is bounded, so every task can hold its ids and only its texts are moved. Rows that share an id count as
    one text, the smallest. With no labelled texts the model scores everything 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += batch.column("text").to_pylist()
            labels += batch.column("label").to_pylist()
        yield pa.RecordBatch.from_pydict({"weights": [fit(rows, labels).astype(np.float32).tobytes()]})

    rows = docs.select(*texts.text_columns("doc_id", "text")).join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id", "label", "order").agg(F.min("text").alias("text"))
    rows = rows.repartition(1).sortWithinPartitions("order", "doc_id", "text")
    model = rows.select("text", "label").mapInArrow(run, "weights binary").first()
    return np.frombuffer(model["weights"], np.float32) if model else np.zeros((1 << BITS) + 1, np.float32)


def scores(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Probability that each text of a batch is good."""
    owner, columns, values = features(texts.raw(batch))
    return sigmoid(np.bincount(owner, weights[columns] * values, minlength=batch.num_rows) + weights[-1])


def score(df: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row. Null and empty texts get the bias; other columns are ignored."""
    texts.prepare(df.sparkSession)
    kind = df.schema[id_column].dataType.simpleString()
    return texts.map_texts(
        df, texts.text_columns(id_column, text_column), f"doc_id {kind}, score double",
        lambda batch: {"doc_id": batch.column("doc_id"), "score": scores(batch, weights).astype(np.float64)},
    )


def train_on_folder(spark: SparkSession, folder: str, docs: DataFrame) -> np.ndarray:
    """Fit on the documents that ``labels`` marks, without the held-out ones."""
    marks = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    marks = marks.groupBy("doc_id").agg(F.min("quality").alias("label")).where(~held_out())
    return train(docs, sampled(marks))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, with the held-out fifth marked."""
    docs = texts.read_documents(spark, folder)
    scored = score(docs, train_on_folder(spark, folder, docs))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier accepts, with all their columns. Null texts are scored as empty ones."""
    weights = train_on_folder(spark, folder, docs)
    texts.prepare(spark)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(scores(batch, weights) >= THRESHOLD))

    return texts.map_texts(docs, [F.col(c) for c in docs.columns], docs.schema, run)

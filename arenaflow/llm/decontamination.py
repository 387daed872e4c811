"""Benchmark passages in documents: item-sized windows compared with items by their exact shingle similarity.

A window has as many words as the benchmark item; a shorter document is one window as a whole. Window and item are compared on their shingles of five words,
weighted by how often they occur. Two steps find the best window of every item without trying them one by one:

- An index of the items' shingles gives the weight that a whole document shares with each item. No window shares
  more, so items for which even that is too little are left out.
- For the others, each occurrence of a shared shingle adds weight to one run of neighbouring windows. The ends of
  these runs give the weight of all windows in one pass.

Nothing is estimated, so no similar window is missed, however its words were changed.

Benchmarks are read in blocks of bounded size, each compared with all documents in one pass over the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from arenaflow.llm import texts

SHINGLE = 5
SIMILARITY = 0.8
ITEMS_AT_ONCE = 20_000  # benchmark items held in memory by each task


def words_of(batch: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words (runs of letters and digits) of all texts, and their bounds by text."""
    t = texts.Texts([(x or b"").decode().lower().encode() for x in batch])
    starts, ends = t.words(letters_only=True)
    hashes = texts.span_hashes(texts.rolling(t.data), starts, ends)
    return hashes, np.searchsorted(t.of(starts), np.arange(t.n + 1))


class Index:
    """The shingles of ``n`` words of some items, by shingle and by item, with how often each item has them."""

    def __init__(self, n: int, shingles: np.ndarray, item: np.ndarray, n_words: np.ndarray):
        self.n, self.n_words = n, n_words
        self.keys, key = np.unique(shingles, return_inverse=True)
        pairs, self.times = np.unique(key * len(n_words) + item, return_counts=True)
        key, self.item = np.divmod(pairs, len(n_words))
        self.of_key = np.searchsorted(key, np.arange(len(self.keys) + 1))
        order = np.argsort(self.item, kind="stable")
        self.of_item = np.searchsorted(self.item[order], np.arange(len(n_words) + 1))
        self.item_keys, self.item_times = key[order], self.times[order]

    def shared(self, key: np.ndarray) -> np.ndarray:
        """The weight that a document with the shingles ``key`` shares with each item."""
        distinct, times = np.unique(key, return_counts=True)
        size = self.of_key[distinct + 1] - self.of_key[distinct]
        pairs = np.repeat(self.of_key[distinct + 1] - np.cumsum(size), size) + np.arange(size.sum())
        return np.bincount(self.item[pairs], np.minimum(self.times[pairs], np.repeat(times, size)))

    def best_window(self, i: int, key: np.ndarray, at: np.ndarray, size: int, last: int) -> tuple[int, int]:
        """The most weight that a window of ``size`` shingles shares with item i, and the first such window.

        ``key`` and ``at`` are the document's shingles and their places, in this order; ``last`` is the last window.
        """
        own = slice(self.of_item[i], self.of_item[i + 1])
        keys, times = self.item_keys[own], self.item_times[own]
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        hit = keys[place] == key
        key, at, times = key[hit], at[hit], times[place[hit]]
        # If the item has a shingle t times, an occurrence counts in the windows without the t-th one before it.
        before = np.arange(len(key)) - times
        full = (before >= 0) & (key[before.clip(0)] == key)
        first = np.maximum(at - size + 1, np.where(full, at[before.clip(0)] + 1, 0))
        final = np.minimum(at, last)
        some = first <= final
        first, final = np.sort(first[some]), np.sort(final[some])
        weight = np.searchsorted(first, first, "right") - np.searchsorted(final, first, "left")
        best = int(weight.argmax())
        return int(weight[best]), int(first[best])

    def matches(self, key: np.ndarray, at: np.ndarray, length: int) -> dict[int, tuple[float, int, int]]:
        """Each matching item's best similarity and window for a document of ``length`` words."""
        order = np.argsort(key, kind="stable")
        key, at = key[order], at[order]
        shared = self.shared(key)
        items = np.flatnonzero(shared)
        n_words = np.minimum(self.n_words[items], length)  # of the windows
        size = n_words - self.n + 1
        total = size + self.n_words[items] - self.n + 1
        close = shared[items] / (total - shared[items]) >= SIMILARITY
        best = {}
        for i, n, shingles, both in zip(*(x[close].tolist() for x in (items, n_words, size, total))):
            weight, start = self.best_window(i, key, at, shingles, length - n)
            if (similarity := weight / (both - weight)) >= SIMILARITY:
                best[i] = similarity, start, n
        return best


class Items:
    """A block of benchmark items with the tables to look them up. Items without words match nothing."""

    def __init__(self, ids: list, batch: list[bytes | None]):
        self.ids = ids
        words, cut = words_of(batch)
        self.n_words = np.diff(cut)
        owner = np.repeat(np.arange(len(batch)), self.n_words)
        self.tables = []
        for n in range(1, SHINGLE + 1):
            runs, first = texts.ngrams(words, owner, n)
            # Fewer words than a shingle has make one shingle.
            own = np.minimum(self.n_words[owner[first]], SHINGLE) == n
            if own.any():
                self.tables.append(Index(n, runs[own], owner[first[own]], self.n_words))

    def search(self, batch: list[bytes | None]) -> list[dict[int, tuple[float, int, int]]]:
        """For each text of a batch, each matching item's best similarity, and that window's first word and size."""
        words, cut = words_of(batch)
        owner = np.repeat(np.arange(len(batch)), np.diff(cut))
        found: list[dict[int, tuple[float, int, int]]] = [{} for _ in batch]
        for table in self.tables:
            runs, first = texts.ngrams(words, owner, table.n)
            key = np.minimum(np.searchsorted(table.keys, runs), len(table.keys) - 1)
            hit = np.flatnonzero(table.keys[key] == runs)
            key, at = key[hit], first[hit]
            bounds = np.searchsorted(at, cut)
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                part = slice(bounds[i], bounds[i + 1])
                found[i] |= table.matches(key[part], at[part] - cut[i], int(cut[i + 1] - cut[i]))
        return found


def item_blocks(benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> list[DataFrame]:
    """Cut a benchmark into parts of about ``at_once`` items; each part is small enough for every task to hold."""
    parts = max(1, -(-benchmark.count() // at_once))
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i) for i in range(parts)]


def load_items(part: DataFrame) -> Items:
    rows = part.select("item_id", F.col("text").cast("binary").alias("text")).collect()
    return Items([r.item_id for r in rows], [r.text for r in rows])


def find_passages(df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item it holds: (doc_id, item_id, similarity, first_word, n_words).

    The last two tell where the most similar window stands. A document shorter than an item is one window.
    ``benchmark`` has columns item_id and text. Null and empty texts on either side match nothing; an item of
    fewer than five words is one shingle, so it matches only where all its words stand. Repeated documents and
    items are matched each on their own, and other columns are ignored.
    """
    texts.prepare(df.sparkSession)
    kinds = [d.schema[c].dataType.simpleString() for d, c in ((df, id_column), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long, n_words long"

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def pass_over(items: Items) -> DataFrame:
        def run(batch: pa.RecordBatch) -> dict | None:
            found = items.search(batch.column("text").to_pylist())
            rows = [(n, i, *match) for n, best in enumerate(found) for i, match in best.items()]
            return rows and {
                "doc_id": batch.column("doc_id").take(pa.array([r[0] for r in rows])),
                "item_id": pa.array([items.ids[r[1]] for r in rows], item_type),
                "similarity": [float(r[2]) for r in rows],
                "first_word": [r[3] for r in rows],
                "n_words": [r[4] for r in rows],
            } or None

        return texts.map_texts(df, texts.text_columns(id_column, text_column), schema, run)

    found = [pass_over(load_items(part)) for part in item_blocks(benchmark)]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_passages(texts.read_documents(spark, folder), read_benchmark(spark, folder))


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    texts.prepare(spark)
    for part in item_blocks(read_benchmark(spark, folder)):
        items = load_items(part)

        def run(batch: pa.RecordBatch, items: Items = items) -> pa.RecordBatch:
            return batch.filter(pa.array([not found for found in items.search(texts.raw(batch))], pa.bool_()))

        docs = texts.map_texts(docs, [F.col(c) for c in docs.columns], docs.schema, run)
    return docs

"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them, components group them.

A document's set holds its distinct shingles of ``shingle`` lower-case words. Documents with equal sets form a
class at once, and one document stands for the class from there on, so copies never multiply work.

Universal hash minima of each set are cut into bands; documents that agree in a band share a bucket. The pairs of
a bucket are not written out. Every member is first compared with one centre, the member that shares most buckets
with others, and confirmed links join documents into components. What stays open are pairs of a bucket whose
documents lie in different components, and every one of them is settled:

- in small buckets the open pairs are listed, checked on their signatures and then confirmed on full sets;
- in large buckets the documents outside the largest component are compared with all members in blocks. One block
  against another is one matrix product, which returns confirmed links only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arenaflow.llm import texts
from arenaflow.session import new_run_folder

BANDS, ROWS = 32, 4  # two sets of similarity 0.8 share no band once in 20 million times
SIMILARITY = 0.8
SMALL = 50  # members of a bucket whose open pairs are listed
BLOCK = 500  # documents on either side of one block comparison
LIKELY = 0.6  # least share of equal minima; over five deviations below SIMILARITY


def _multipliers(count: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    return draw.integers(1, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(0, 1 << 63, count, np.uint64)


def sets_of(batch: list[bytes | None], shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and their bounds by text.

    A text of fewer words than a shingle has its whole word sequence as its one shingle; without words, none.
    """
    t = texts.Texts(batch, lower=True)
    starts, ends = t.words()
    owner = t.of(starts)
    words = texts.span_hashes(texts.rolling(t.data), starts, ends)
    count = np.bincount(owner, minlength=t.n)
    parts = [texts.ngrams(words, owner, shingle)]
    parts[0] = parts[0][0], owner[parts[0][1]]
    for size in range(1, shingle):
        short = count[owner] == size
        if short.any():
            runs, first = texts.ngrams(words[short], owner[short], size)
            parts.append((runs, owner[short][first]))
    values, of = (np.concatenate(p) for p in zip(*parts))
    order = np.lexsort((values, of))
    values, of = values[order], of[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    values, of = values[new], of[new]
    return values, np.searchsorted(of, np.arange(t.n + 1))


def signatures(df: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, n_shingles, set_key, minima, bands): the set's size, a key of the whole set, its signature and bands."""
    a, b = _multipliers(BANDS * ROWS)
    half = np.uint64(32)

    def run(batch: pa.RecordBatch) -> dict:
        values, cut = sets_of(batch.column("text").to_pylist(), shingle)
        some = np.flatnonzero(np.diff(cut))
        at = cut[some]
        keys = np.zeros((batch.num_rows, 2), np.uint64)
        bands = np.zeros((len(some), BANDS), np.uint64)
        minima = np.zeros((len(some), BANDS * ROWS), np.uint32)
        if len(some):
            keys[some, 0] = np.add.reduceat(values, at)
            keys[some, 1] = np.add.reduceat(texts.mix(values), at)
            for i in range(BANDS * ROWS):
                least = np.minimum.reduceat((values * a[i] + b[i]) >> half, at)
                minima[:, i] = least
                bands[:, i // ROWS] = texts.mix(bands[:, i // ROWS] * a[0] + least + np.uint64(i + 1))
        has = np.zeros(batch.num_rows + 1, np.int32)
        has[some + 1] = 1
        has = np.cumsum(has, dtype=np.int32)
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": np.diff(cut),
            "set_key": pa.array([k.tobytes() for k in keys], pa.binary()),
            "minima": pa.ListArray.from_arrays(has * np.int32(BANDS * ROWS), minima.ravel().view(np.int32)),
            "bands": pa.ListArray.from_arrays(has * np.int32(BANDS), bands.ravel().view(np.int64)),
        }

    kind = df.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_key binary, minima array<int>, bands array<long>"
    return texts.map_texts(df, texts.text_columns(id_column, text_column), schema, run)


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    ``sets`` holds one signature row per document of the pairs, ``docs`` their texts as (doc_id, text).
    """
    def side(name: str, table: DataFrame) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in table.columns[1:]])

    known = sets.select("doc_id", "n_shingles", "minima")
    agree = F.size(F.filter(F.zip_with("a_minima", "b_minima", lambda x, y: x == y), lambda same: same))
    likely = (
        pairs.join(side("a", known), "a").join(side("b", known), "b")
        .where(F.least("a_n_shingles", "b_n_shingles") >= F.greatest("a_n_shingles", "b_n_shingles") * similarity)
        .where(agree >= LIKELY * BANDS * ROWS)
        .select("a", "b")
    )
    both = likely.join(side("a", docs), "a").join(side("b", docs), "b")

    def run(batch: pa.RecordBatch) -> dict:
        x, cut_x = sets_of(batch.column("text").to_pylist(), shingle)
        y, cut_y = sets_of(batch.column("b_text").to_pylist(), shingle)
        keep = []
        for i in range(batch.num_rows):
            a, b = x[cut_x[i] : cut_x[i + 1]], y[cut_y[i] : cut_y[i + 1]]
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= round(100 * similarity) * (len(a) + len(b) - shared))
        kept = batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        return {"a": kept.column("a"), "b": kept.column("b")}

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = [F.col("a"), F.col("b"), F.col("a_text").alias("text"), F.col("b_text")]
    return texts.map_texts(both, columns, f"a {kind}, b {kind}", run)


def components(links: DataFrame, folder: str) -> DataFrame:
    """(doc_id, component_id) of every linked document: the smallest id that its links lead to.

    Alternates two steps until no link changes. Large-star ties each document's larger neighbours to its
    smallest neighbour; small-star does the same for its smaller neighbours and itself. Both shrink paths
    and keep what is connected. Each round is written below ``folder``, which cuts the lineage.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct()
    before = None
    for turn in range(1000):
        path = f"{folder}/links-{turn}.parquet"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # Large-star: v and its smallest neighbour, itself included; every larger neighbour moves there.
        both = links.select("v", "u").unionAll(links.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        # Small-star: smaller neighbours and the document itself move to the smallest of them.
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        links = small.unionAll(least.select("v", F.col("m").alias("u"))).distinct()
    return links.groupBy(F.col("v").alias("doc_id")).agg(F.min("u").alias("component_id")).unionAll(
        links.select("u", "u").distinct().toDF("doc_id", "component_id").join(
            links.select(F.col("v").alias("doc_id")), "doc_id", "left_anti"
        )
    )


def central(buckets: DataFrame) -> DataFrame:
    """(band, centre): of each bucket's members the one that meets most documents over all its buckets."""
    sizes = buckets.groupBy("band").agg(F.count("*").alias("size"))
    met = buckets.join(sizes, "band").groupBy("doc_id").agg(F.sum("size").alias("met"))
    return buckets.join(met, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("a"))


def open_members(buckets: DataFrame, grouped: DataFrame) -> DataFrame:
    """(band, size, main, doc_id, component_id) for buckets whose members lie in different components.

    ``main`` is the bucket's component with most members there.
    """
    members = buckets.join(grouped, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    parts = members.groupBy("band", "component_id").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("band").agg(
        F.sum("n").alias("size"), F.max_by("component_id", F.struct("n", "component_id")).alias("main"),
        F.count("*").alias("parts"),
    ).where("parts > 1").drop("parts")
    return members.join(mixed, "band")


def block_links(members: DataFrame, docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links of large open buckets: documents outside the main component against all members, block by block."""
    wide = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), wide).cast("int")
    rows = members.join(docs, "doc_id").select("band", "doc_id", "text", "component_id", "main", own.alias("own"), wide.alias("wide"))
    others = F.explode(F.sequence(F.lit(0), F.col("wide") - 1))
    left = rows.where("component_id != main").select("band", F.col("own").alias("x"), others.alias("y"), "doc_id", "text")
    right = rows.select("band", others.alias("x"), F.col("own").alias("y"), "doc_id", "text")
    right = right.select([F.col(c).alias(f"{c}_right") for c in right.columns])

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        found = np.zeros((2, 0), np.int64)
        if a.num_rows and b.num_rows:
            x, cut_x = sets_of(a.column("text").to_pylist(), shingle)
            y, cut_y = sets_of(b.column("text_right").to_pylist(), shingle)
            found = np.stack(similar_sets(x, cut_x, y, cut_y, similarity))
        return pa.table({"a": a.column("doc_id").take(pa.array(found[0])), "b": b.column("doc_id_right").take(pa.array(found[1]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    both = left.groupBy("band", "x", "y").cogroup(right.groupBy("band_right", "x_right", "y_right"))
    found = both.applyInArrow(compare, f"a {kind}, b {kind}")
    return found.where("a != b")


def similar_sets(
    x: np.ndarray, cut_x: np.ndarray, y: np.ndarray, cut_y: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a set of x and a set of y that are similar enough, one range of shingles at a time."""
    size_x, size_y = np.diff(cut_x), np.diff(cut_y)
    both, place = np.unique(np.concatenate((x, y)), return_inverse=True)
    row_x, row_y = np.repeat(np.arange(len(size_x)), size_x), np.repeat(np.arange(len(size_y)), size_y)
    place_x, place_y = place[: len(x)], place[len(x) :]
    shared = np.zeros((len(size_x), len(size_y)), np.float32)
    for low in range(0, len(both), 4096):
        left, right = np.zeros((len(size_x), 4096), np.float32), np.zeros((len(size_y), 4096), np.float32)
        own_x, own_y = place_x // 4096 == low // 4096, place_y // 4096 == low // 4096
        left[row_x[own_x], place_x[own_x] - low] = 1
        right[row_y[own_y], place_y[own_y] - low] = 1
        shared += left @ right.T
    total = size_x[:, None] + size_y[None, :] - shared
    return np.nonzero((100 * shared >= round(100 * similarity) * total) & (shared > 0))


def near_duplicates(
    df: DataFrame, shingle: int = 5, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: (doc_id, n_shingles, component_id, kept).

    ``component_id`` is the smallest id among all documents reachable over links, ``kept`` marks the document that
    has it as its own id. Texts without words are linked with nothing, and so are rows without an id. Rows that
    repeat an id count as one document. Other columns are ignored.
    """
    spark = df.sparkSession
    texts.prepare(spark)
    folder = new_run_folder(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}.parquet")
        return spark.read.parquet(f"{folder}/{name}.parquet")

    sets = stored(signatures(df, shingle, id_column, text_column), "sets")
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    first = sets.join(classes, "set_key").where("doc_id = first")
    members = first.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    buckets = stored(members.join(shared.select("band"), "band").distinct(), "buckets")
    candidates = buckets.select("doc_id").distinct()
    known = stored(first.join(candidates, "doc_id").select("doc_id", "n_shingles", "minima").dropDuplicates(["doc_id"]), "known")
    docs = df.select(*texts.text_columns(id_column, text_column)).join(candidates, "doc_id").dropDuplicates(["doc_id"])
    docs = stored(docs, "texts")

    stars = buckets.join(central(buckets), "band").where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = stored(confirmed(stars, known, docs, shingle, similarity), "stars")
    rest = stored(open_members(buckets, components(links, f"{folder}/first")), "open")
    small = rest.where(F.col("size") <= SMALL).select("band", "doc_id", "component_id")
    pairs = small.select("band", F.col("doc_id").alias("a"), F.col("component_id").alias("of_a")).join(
        small.select("band", F.col("doc_id").alias("b"), F.col("component_id").alias("of_b")), "band"
    )
    pairs = pairs.where("a < b and of_a != of_b").select("a", "b").distinct()
    more = confirmed(pairs, known, docs, shingle, similarity)
    large = block_links(rest.where(F.col("size") > SMALL), docs, shingle, similarity)
    links = stored(links.unionAll(more).unionAll(large), "links")

    # Documents of one class, and rows of one id, share a component: the class's first id stands for them.
    grouped = components(links, f"{folder}/all")
    ids = sets.join(classes, "set_key", "left").join(grouped.withColumnRenamed("doc_id", "first"), "first", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "first")).otherwise(F.col("doc_id"))
    return ids.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of two words."""
    return near_duplicates(texts.read_documents(spark, folder), shingle=2)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate component, with all its columns; ``folder`` isn't read.

    Rows that repeat an id are one document. Rows without an id are told apart by their text, so they are grouped
    like all others; those without words as well are kept.
    """
    own = F.xxhash64("text").bitwiseAND(F.lit((1 << 63) - 1))
    if isinstance(docs.schema["doc_id"].dataType, StringType):
        own = own.cast("string")
    blank = F.col("doc_id").isNull() & ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^ \t-\r]")
    key = "document_key"
    while key in docs.columns:
        key += "_"
    keyed = docs.where(~blank).withColumn(key, F.coalesce("doc_id", own))
    kept = near_duplicates(keyed, id_column=key).where("kept").select(F.col("doc_id").alias(key))
    one = keyed.join(kept.distinct(), key, "left_semi").dropDuplicates([key])
    return one.select(docs.columns).unionByName(docs.where(blank))

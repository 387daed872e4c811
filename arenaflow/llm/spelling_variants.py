"""Spelling variants of words: which words differ by one letter, and which of them is the usual form.

Every word is closed by a terminator and written in all its rotations. Turned so that the edited letter stands last,
two words that differ by one replaced letter share all but that letter. A word with a letter too many starts with
the whole rotation of the word without it. In sorted order, all these neighbours lie in one range of rotations that
begin alike. One pass over the sorted rotations closes each range when it ends. A range has at most one word for each
letter of the alphabet and one without it, so memory stays small however many words begin alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts
from arenaflow.session import new_run_folder

END = "\x00"
LETTERS = "A-Za-zÀ-ÿ"
FOUND = "word string, near long, best_n long, best string"


def letter_runs(docs: DataFrame, least: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every maximal run of at least ``least`` letters, with A-Z in lower case: (doc_id, word). Null texts have none."""
    runs = F.explode(F.regexp_extract_all(F.col(text_column), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0)))
    plain = F.octet_length("word") == F.char_length("word")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(plain, F.lower("word")).otherwise(F.translate("word", upper, upper.lower()))
    return docs.select(F.col(id_column).alias("doc_id"), runs.alias("word")).select("doc_id", lowered.alias("word"))


def rotations(words: DataFrame, least: int) -> DataFrame:
    """All rotations of the terminated words, sorted, with those that begin alike in one partition."""
    at = F.explode(F.sequence(F.lit(0), F.char_length("word")))
    turned = words.select("word", "n", at.alias("at")).select(
        F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr("substring(word, 1, at)")).alias("rotation"), "n"
    )
    # A range's words share all but the last letter of a rotation: at least as many letters as the shortest word.
    return turned.repartition(F.substring("rotation", 1, least)).sortWithinPartitions("rotation")


class Range:
    """Rotations that equal ``start`` or add one letter to it."""

    def __init__(self, start: str):
        self.start = start
        self.whole: tuple[int, str] | None = None  # (-n, word) of the rotation that equals ``start``
        self.longer: list[tuple[int, str, bool]] = []  # (-n, word, whether its last letter may be left out)

    def neighbours(self) -> Iterator[tuple[str, int, int, str]]:
        """For each word its number of neighbours here, and the most frequent of them."""
        ranked = sorted(self.longer)
        for place, (n, word, spare) in enumerate(ranked):
            near = [ranked[0 if place else 1][:2]] if len(ranked) > 1 else []
            if self.whole and spare:
                near.append(self.whole)
            if near:
                best = min(near)
                yield word, len(ranked) - 1 + (self.whole is not None and spare), -best[0], best[1]
        spared = [entry[:2] for entry in ranked if entry[2]]
        if self.whole and spared:
            yield self.whole[1], len(spared), -spared[0][0], spared[0][1]


def unturned(rotation: str) -> str:
    """The word that a rotation was made of."""
    tail, _, head = rotation.partition(END)
    return head + tail


def scan(rows: Iterator[tuple[str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """Neighbours among sorted rotations, range by range: (word, near words, n of the most frequent one, that one).

    A pair of words meets in one range only: where a letter occurs several times in a row, the first one is left out.
    """
    open_ranges: list[Range] = []
    before = ""
    rotation, n = next(rows, ("", 0))
    while rotation:
        after, next_n = next(rows, ("", 0))
        start = rotation[:-1]
        while open_ranges and not rotation.startswith(open_ranges[-1].start):
            yield from open_ranges.pop().neighbours()
        if rotation[-1] != END and (before.startswith(start) or after.startswith(start)):
            if not open_ranges or open_ranges[-1].start != start:
                open_ranges.append(Range(start))
            open_ranges[-1].longer.append((-n, unturned(rotation), rotation[-2] != rotation[-1]))
        if after.startswith(rotation):
            open_ranges.append(Range(rotation))
            open_ranges[-1].whole = (-n, unturned(rotation))
        before, rotation, n = rotation, after, next_n
    while open_ranges:
        yield from open_ranges.pop().neighbours()


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for b in batches for row in zip(b.column("rotation").to_pylist(), b.column("n").to_pylist()))
    found: list[tuple] = []
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
        return pa.RecordBatch.from_arrays(columns, ["word", "near", "best_n", "best"])

    for entry in scan(rows):
        found.append(entry)
        if len(found) == 10_000:
            yield batch()
            found.clear()
    if found:
        yield batch()


def spelling_forms(words: DataFrame, least: int = 7, occurrences: int = 2, factor: int = 10) -> DataFrame:
    """Group words (one row per occurrence, column ``word``) with the usual form of their spelling.

    Words of fewer than ``least`` letters or ``occurrences`` rows are left out, as are null words. Two words are near
    if they differ by one inserted, deleted or replaced letter. A word's form is its most frequent near word (the
    smallest of equals) if that occurs at least ``factor`` times as often, else null. Its root is found by following
    forms to the last. Returns (word, form, root, n, n_near, form_n). Other columns are ignored; words must not hold
    the character U+0000.
    """
    spark = words.sparkSession
    texts.prepare(spark)
    root = new_run_folder(spark, "spelling")
    counted = words.where(F.char_length("word") >= least).groupBy("word").agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= occurrences).write.parquet(f"{root}/words")
    counted = spark.read.parquet(f"{root}/words")

    found = rotations(counted, least).mapInArrow(_scan_batches, FOUND)
    top = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("rarity"), "best")))
    merged = counted.unionByName(found, allowMissingColumns=True).groupBy("word").agg(
        F.max("n").alias("n"), F.coalesce(F.sum("near"), F.lit(0)).alias("n_near"), top.alias("top")
    )
    top_n = -F.col("top.rarity")
    usual = top_n >= factor * F.col("n")
    merged.select(
        "word", F.when(usual, F.col("top.best")).alias("form"), "n", "n_near", F.when(usual, top_n).alias("form_n")
    ).write.parquet(f"{root}/forms")
    forms = spark.read.parquet(f"{root}/forms")
    roots = follow(forms, factor).withColumnRenamed("word", "variant")
    joined = forms.join(roots, F.col("word") == F.col("variant"), "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(forms: DataFrame, factor: int) -> DataFrame:
    """The last form of every word that has one: (word, root). Each join doubles the steps taken so far."""
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    top = forms.agg(F.max("form_n")).first()[0] or 1
    longest = max(1, int(math.log(top, factor)) + 1)  # each step multiplies the number of occurrences
    for _ in range((longest - 1).bit_length()):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return steps


def spelling_forms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_forms(letter_runs(texts.read_documents(spark, folder)))

"""Quality rules as a ledger of bits: measure once, judge many times.

Every rule is evaluated once per document. A document's row keeps its measurements and one bit per rule
that it fails. A policy is a bit mask of the rules it enforces, so a new policy version, or the effect of
leaving a rule out, is a bitwise test over the stored ledger and never reads a text again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts

WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

# Name of each rule, in bit order, with the condition under which a document fails it.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 30 * n_words",
    "repeated_lines": "n_dup_lines >= 10 and 50 * n_dup_lines > n_words",
}
# Rules that each policy version enforces. The first two are what every policy shares.
BASE = ("few_words", "repeated_words")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "many_symbols"),
    "v2": tuple(RULES),
}
CURRENT = "v2"


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def measure(batch: pa.RecordBatch) -> dict:
    """Count words, their characters, symbols, repeated lines and words in repeated windows per text."""
    t = texts.Texts(batch.column("text").to_pylist())
    starts, ends = t.words()
    owner = t.of(starts)
    table = texts.rolling(t.data)
    hashes = texts.span_hashes(table, starts, ends)

    runs, first = texts.ngrams(hashes, owner, WINDOW)
    again = repeated(runs, owner[first])
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + WINDOW, -1)
    in_window = np.cumsum(cover)[:-1] > 0

    line_end = np.flatnonzero(t.data == 10)
    line_start = np.concatenate(([0], line_end[:-1] + 1))
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    lines = texts.span_hashes(table, line_start, line_end)
    line_owner = t.of(line_start)
    later = repeated(lines, line_owner, first_too=False)

    letters = ((t.data & 0xC0) != 0x80) & ~texts.SPACE[t.data]
    return {
        "doc_id": batch.column("doc_id"),
        "n_words": np.bincount(owner, minlength=t.n),
        "word_chars": t.per_text(letters),
        "n_symbols": t.per_text(_SYMBOL[t.data]),
        "n_dup_lines": np.bincount(line_owner[later], minlength=t.n),
        "n_repeat_words": np.bincount(owner[in_window], minlength=t.n),
    }


def repeated(values: np.ndarray, owner: np.ndarray, first_too: bool = True) -> np.ndarray:
    """Which values occur more than once within their text; without ``first_too``, which occurred before."""
    order = np.lexsort((values, owner))
    same = (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    if first_too:
        out[order[:-1][same]] = True
    return out


def ledger(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, the measurements and ``failed``, the bits of the rules it fails.

    Null and empty texts count no words, so they fail ``few_words``. Repeated rows are measured alike;
    other columns are ignored.
    """
    texts.prepare(df.sparkSession)
    kind = df.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)
    measured = texts.map_texts(df, texts.text_columns(id_column, text_column), schema, measure)
    bits = sum((F.expr(rule).cast("long") * (1 << i) for i, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed", bits)


def passes(policy: str = CURRENT, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted by failure bits (at most 2 to the number of rules), so the ablation of
    every rule is computed over that small table. Rules that reject nothing have zero counts.
    """
    active = mask(POLICIES[policy])
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(active)).alias("bits")).agg(F.count("*").alias("n"))
    one = {rule: mask((rule,)) for rule in POLICIES[policy]}
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    per_rule = [
        F.struct(
            F.lit(rule).alias("rule"),
            count(F.col("bits").bitwiseAND(F.lit(bit)) != 0).alias("failed"),
            count(F.col("bits") == bit).alias("only_this_rule"),
        )
        for rule, bit in one.items()
    ]
    return patterns.agg(F.array(*per_rule).alias("r")).select(F.inline("r"))


def quality_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    rows = ledger(texts.read_documents(spark, folder))
    base = mask(BASE)
    return rows.select(
        "doc_id", *MEASURES,
        (F.col("failed").bitwiseAND(F.lit(base)) != 0).alias("base_failed"),
        passes().alias("kept"),
        "failed",
    )

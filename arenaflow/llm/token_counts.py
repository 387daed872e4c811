"""Token counts of a text's sections, from one encoding of the whole text.

Encoding each section by itself changes the tokens at its edges, and the parts no longer add up to the
whole. Here a text is encoded once. The tokens' character spans come from their byte lengths, and an
interval join of these spans with the section spans says how many tokens each section holds. A token that
crosses a boundary goes to exactly one section, by a stated rule, so the counts of sections that cover the
text add up to its token count.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the tokenizer cuts text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")


def read_ranks(path: str | None = None) -> bytes:
    """The tokenizer's rank file; ``path`` defaults to the 50k byte vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encoding(ranks: bytes):
    """The tokenizer and the byte length of each of its tokens."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    lengths[list(table.values())] = [len(t) for t in table]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def attribute(
    starts: np.ndarray, ends: np.ndarray, section_starts: np.ndarray, section_ends: np.ndarray, rule: str
) -> np.ndarray:
    """How many of the spans ``starts:ends`` each section gets. Sections are in order and don't overlap.

    ``first`` gives a token to the section of its first character, ``last`` to that of its last one, and
    ``most`` to the section holding most of it (the earlier one of equals). Tokens whose deciding
    characters lie in no section count nowhere.
    """
    if not len(section_starts):
        return np.zeros(0, np.int64)
    if rule == "most":
        # The longest overlap is with the section at either end, or with one that lies within the token.
        first = np.searchsorted(section_ends, starts, "right")
        last = np.searchsorted(section_starts, ends, "left") - 1
        best, most = np.full(len(starts), -1), np.zeros(len(starts), np.int64)
        for step in range(int((last - first).max(initial=-1)) + 1):
            at = np.minimum(first + step, len(section_starts) - 1)
            shared = np.minimum(ends, section_ends[at]) - np.maximum(starts, section_starts[at])
            better = (first + step <= last) & (shared > most)
            best[better], most[better] = at[better], shared[better]
        owner = best[best >= 0]
    else:
        point = starts if rule == "first" else np.maximum(ends - 1, starts)
        at = np.searchsorted(section_starts, point, "right") - 1
        owner = at[(at >= 0) & (point < section_ends[np.maximum(at, 0)])]
    return np.bincount(owner, minlength=len(section_starts))


def paragraphs(text: str) -> np.ndarray:
    """Sections that cover a text: each line with its line feed, as rows of (start, end) in characters."""
    sizes = np.fromiter((len(line) + 1 for line in text.split("\n")), np.int64)
    sizes[-1] -= 1
    if len(sizes) > 1 and not sizes[-1]:
        sizes = sizes[:-1]
    ends = np.cumsum(sizes)
    return np.stack([ends - sizes, ends], 1)


def token_spans(data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character spans of tokens with the given byte sizes; a token holding part of a character covers it."""
    leading = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    ends = np.cumsum(sizes)
    return leading[ends - sizes] - 1, leading[ends - 1]


def count_tokens(
    df: DataFrame, ranks: bytes, rule: str = "first", id_column: str = "doc_id", text_column: str = "text",
    sections_column: str | None = None,
) -> DataFrame:
    """One row per section: (doc_id, section, start, end, n_tokens).

    ``sections_column`` names an array of structs (start, end) in characters, in order and without overlap;
    without it the sections are the text's lines. A token on a boundary goes by ``rule`` (see
    :func:`attribute`). An empty or null text has one empty section with no tokens; a null or empty section
    list gives no rows. Repeated rows are counted again, and other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule: {rule!r}; one of {RULES}")
    texts.prepare(df.sparkSession)
    tokenizer: list = []

    def run(batch: pa.RecordBatch) -> dict | None:
        if not tokenizer:
            tokenizer.extend(encoding(ranks))
        encoder, lengths = tokenizer
        given = batch.column("sections").to_pylist() if sections_column else None
        rows, spans, counts = [], [], []
        for i, data in enumerate(batch.column("text").to_pylist()):
            text = data.decode()
            cut = paragraphs(text) if given is None else np.array([[s["start"], s["end"]] for s in given[i] or []]).reshape(-1, 2)
            ids = np.asarray(encoder.encode_ordinary(text), np.int64)
            starts, ends = token_spans(data, lengths[ids]) if len(ids) else (ids, ids)
            rows.append(len(cut))
            spans.append(cut)
            counts.append(attribute(starts, ends, cut[:, 0], cut[:, 1], rule))
        span = np.concatenate(spans).astype(np.int64)
        number = np.concatenate([np.arange(n) for n in rows])
        return {
            "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(rows)), rows))),
            "section": number, "start": span[:, 0], "end": span[:, 1],
            "n_tokens": np.concatenate(counts).astype(np.int64),
        }

    columns = texts.text_columns(id_column, text_column)
    if sections_column:
        columns.append(F.col(sections_column).alias("sections"))
    kind = df.schema[id_column].dataType.simpleString()
    return texts.map_texts(df, columns, f"doc_id {kind}, section long, start long, end long, n_tokens long", run)


def paragraph_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of every document; a token across a line end counts where it starts."""
    return count_tokens(texts.read_documents(spark, folder), read_ranks())

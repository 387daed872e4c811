"""SentencePiece encoding and decoding through a table of distinct marked words.

The tokenizer writes every space as the marker U+2581 and puts one marker before the text. When no piece
of the vocabulary has a marker after another character, no piece can cross from one marked word (a run of
markers and what follows up to the next marker) into the next. The ids of a text are then the ids of its
marked words, side by side. Each task keeps a table of the distinct words it has met, segments the new words of
many texts in one call, and joins ids and surface text back by position. Nothing is shuffled and each text is read
once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from arenaflow.llm import texts

MARK = "▁"
TABLE_SIZE = 400_000
MODEL_FILE = "piece_bpe_32k.model"
_WORDS = re.compile(f"{MARK}+[^{MARK}]*")


class Word(NamedTuple):
    """What a marked word adds to a text: number of ids, the ids as decimal text, and its surface."""

    size: int
    listed: str
    surface: str


class WordTable:
    """The distinct marked words met so far; cut back to the words of the latest texts when it is full."""

    def __init__(self, model: bytes, size: int = TABLE_SIZE):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=model)
        self.size = size
        self.known: dict[str, Word] = {}

    def segment(self, texts: list[str]) -> Iterator[list[Word]]:
        """For each text the entries of its marked words, by position. An empty text has none."""
        listed = [marked_words(text) if text else [] for text in texts]
        distinct = set().union(*listed)
        new = list(distinct - self.known.keys())
        if new:
            if len(self.known) + len(new) > self.size:
                self.known = {w: self.known[w] for w in distinct if w in self.known}
            # The tokenizer puts the first marker itself; a lone marker is a piece of its own.
            ids = self.pieces.encode([w[1:] for w in new], num_threads=1)
            ids = [i or [self.pieces.piece_to_id(MARK)] for i in ids]
            surfaces = self.pieces.decode(ids, num_threads=1)
            self.known.update((w, Word(len(i), ",".join(map(str, i)), " " + s)) for w, i, s in zip(new, ids, surfaces))
        return ([self.known[w] for w in words] for words in listed)


def marked_words(text: str) -> list[str]:
    """Cut a text at its markers: each word starts with a run of markers, the first one added."""
    return _WORDS.findall(MARK + text.replace(" ", MARK))


def words_are_closed(model: bytes) -> bool:
    """Whether no piece has a marker after another character, so that marked words encode on their own."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return not any(MARK in pieces.id_to_piece(i).lstrip(MARK) for i in range(pieces.get_piece_size()))


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; ``path`` defaults to the 32k model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode(df: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text: (doc_id, ids, decoded).

    Null and empty texts give no ids and an empty text. Repeated rows are encoded again; other columns
    are ignored. A vocabulary whose pieces cross markers is refused.
    """
    return _apply(
        df, model, id_column, text_column, "ids array<int>, decoded string", (pa.list_(pa.int32()), pa.string()),
        lambda words: (np.fromstring(",".join([w.listed for w in words]), np.int32, sep=","), surface(words)),
    )


def surface(words: list[Word]) -> str:
    """The text that the words decode to, without the marker the tokenizer added."""
    return "".join([w.surface for w in words])[1:]


def digests(df: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Like :func:`encode`, with the count of ids and SHA-256 digests in place of the long values."""

    def digest(words: list[Word]) -> tuple:
        listed = ",".join([w.listed for w in words])
        return sum([w.size for w in words]), sha256(listed), sha256(surface(words))

    return _apply(
        df, model, id_column, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string",
        (pa.int64(), pa.string(), pa.string()), digest,
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _apply(df, model, id_column, text_column, fields, types, of) -> DataFrame:
    if not words_are_closed(model):
        raise ValueError("pieces of this vocabulary cross word markers; marked words can't be encoded one by one")
    texts.prepare(df.sparkSession)
    names = [f.split()[0] for f in fields.split(", ")]
    table: list[WordTable] = []

    def run(batch: pa.RecordBatch) -> dict:
        if not table:
            table.append(WordTable(model))
        rows = map(of, table[0].segment([t.decode() for t in batch.column("text").to_pylist()]))
        columns = zip(*rows)
        return {"doc_id": batch.column("doc_id")} | {n: pa.array(c, t) for n, c, t in zip(names, columns, types)}

    kind = df.schema[id_column].dataType.simpleString()
    return texts.map_texts(df, texts.text_columns(id_column, text_column), f"doc_id {kind}, {fields}", run)


def piece_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count of pieces and digests of ids and decoded text of every document."""
    return digests(texts.read_documents(spark, folder), read_model())


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' ids and decoded text, as the last step of a corpus run; ``folder`` isn't read."""
    return encode(docs, read_model())

"""Token shards: bit-planes against plain arrays, ids against the tokenizer library, documents read back."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from arenaflow.llm import token_shards
from arenaflow.llm.token_shards import WaveletMatrix


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("top", [1, 3, 50_257, 70_000])
def test_planes_answer_like_an_array(size, top):
    ids = np.random.default_rng(size + top).integers(0, top, size).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(*WaveletMatrix.of(ids).to_bytes(), size)
    assert (matrix.ids() == ids).all()
    at = np.arange(0, size, 7)
    assert (matrix.access(at) == ids[at]).all()
    for token in [*ids[:5].tolist(), 0, top + 5, 1 << 20]:
        assert (matrix.places(token) == np.flatnonzero(ids == token)).all()
        assert matrix.count(token, size // 3, size // 2) == (ids[size // 3 : size // 2] == token).sum()


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    texts = {
        7: "One two, three!", 3: None, 1: "", 12: "a <|endoftext|> b", 5: "x" * 30_000, 9: "naïve  \n\n 漢字 'll 12345",
        4: " ".join(f"word{i}" for i in range(3000)),
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, part int")
    path = f"{tmp_path_factory.mktemp('shards')}/tokens"
    token_shards.write_shards(docs.repartition(3), path, token_shards.read_tokenizer(), end_id=2, shard_tokens=500)
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(token_shards.read_tokenizer())
    return path, {i: library.encode(texts[i] or "", add_special_tokens=False).ids + [2] for i in sorted(texts)}


def test_documents_read_back(spark, written):
    path, ids = written
    start, want = 0, []
    for doc_id, tokens in ids.items():
        want.append((doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes())))
        start += len(tokens)
    assert sorted(map(tuple, token_shards.document_digests(spark, path).collect())) == want


def test_tokens_are_counted_and_found(spark, written):
    path, ids = written
    token = ids[4][0]
    want = sorted((i, k) for i, tokens in ids.items() for k, t in enumerate(tokens) if t == token)
    assert sorted(map(tuple, token_shards.find_token(spark, path, token).collect())) == want
    totals = {r.token: r.n for r in token_shards.token_totals(spark, path, [token, 2, 50_000]).collect()}
    assert totals == {t: sum(tokens.count(t) for tokens in ids.values()) for t in (token, 2, 50_000)}


def test_repeated_and_missing_ids_and_an_empty_table(spark, tmp_path):
    rows = [(None, "b"), (None, "b"), ("k", "a"), ("k", "a a")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    token_shards.write_shards(docs, f"{tmp_path}/some", token_shards.read_tokenizer(), end_id=2)
    got = token_shards.document_digests(spark, f"{tmp_path}/some").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, "k", "k"]
    assert [r.start for r in got[:3]] == [0, 2, 4] and sorted(r.n_tokens for r in got) == [2, 2, 2, 3]
    token_shards.write_shards(docs.limit(0), f"{tmp_path}/none", token_shards.read_tokenizer(), end_id=2)
    assert token_shards.document_digests(spark, f"{tmp_path}/none").collect() == []

"""Corpus operators on small made-up tables, against brute force, round trips and the tokenizer libraries.

Rows include null and empty texts, repeated rows and extra columns whose names clash with the results'.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenaflow.llm import (
    chat_format, context_trees, decontamination, language_model, near_duplicates, personal_data, personal_patterns,
    quality_classifier, quality_rules, repeated_passages, sentencepieces, token_counts,
)
from arenaflow.llm.char_tagger import Tagger

DRAW = random.Random(3)
SYLLABLES = ["ba", "re", "ti", "nó", "lus", "me", "dor", "a"]


def sentence(n: int) -> str:
    return " ".join("".join(DRAW.choices(SYLLABLES, k=DRAW.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = sentence(150)
    words = long.split(" ")
    near = " ".join([*words[:70], "changed", *words[71:]])
    rows = [None, "", " ", "\n\n", "one", "a  b\t\n c ", "x" * 3000, long, long, near, sentence(40) + " " + long[100:450]]
    return dict(enumerate(rows + [sentence(DRAW.randint(1, 120)) for _ in range(40)], 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", -1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, block int").repartition(3)


def test_repeated_passages_match_brute_force(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    for row in repeated_passages.remove_repeats(docs).collect():
        b = data[row.doc_id]
        gone = {p for k in range(len(b) - 199) if seen[b[k : k + 200]] > 1 for p in range(k, k + 200)}
        assert bytes(row.kept) == bytes(c for p, c in enumerate(b) if p not in gone)
        assert (row.n_removed, row.n_spans) == (len(gone), sum(p - 1 not in gone for p in gone))


def test_repeated_passages_stay_right_with_more_buckets(docs, monkeypatch):
    one = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 200)  # over 64 blocks, so more than the fewest buckets
    assert {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()} == one


def test_a_bucket_of_passages_gets_no_more_keys_than_a_block_has():
    keys = np.arange(0, 1 << 64, 1 << 44, dtype=np.uint64)
    for blocks in (1, 64, 65, 1000):
        sizes = np.bincount(repeated_passages.by_top_bits(keys, repeated_passages.bucket_count(blocks)))
        assert sizes.max() == sizes.min() <= len(keys) / blocks


def test_cover_differences_take_every_value():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("small", [50, 1])
def test_near_duplicates_match_brute_force(docs, texts, small, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", small)  # both ways to settle a bucket
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {*zip(w, w[1:])} if len(w) > 1 else {*w}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_components_of_a_long_chain(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a long, b long")
    got = near_duplicates.components(links, str(tmp_path)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_pieces_equal_the_tokenizer_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = sentencepieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    for row in sentencepieces.encode(docs, model).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert (list(row.ids), row.decoded) == (ids, library.decode(ids))


def test_section_tokens_add_up(docs, texts):
    ranks = token_counts.read_ranks()
    encoder, _ = token_counts.encoding(ranks)
    whole = {i: len(encoder.encode_ordinary(t or "")) for i, t in texts.items()}
    for rule in token_counts.RULES:
        counts = token_counts.count_tokens(docs, ranks, rule).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"))
        assert {r.doc_id: r.n for r in counts.collect()} == whole


def test_a_token_on_a_boundary_goes_by_the_rule():
    starts, ends = np.array([0, 2]), np.array([2, 7])  # the second token has one character left of the boundary at 3
    sections = np.array([0, 3]), np.array([3, 9])
    got = {rule: token_counts.attribute(starts, ends, *sections, rule).tolist() for rule in token_counts.RULES}
    assert got == {"first": [2, 0], "last": [1, 1], "most": [1, 1]}


def test_chats_read_back_exactly(spark):
    # Made-up turns: control strings, backslashes, merged neighbours, nulls and odd roles.
    turns = ["###", "####", "\\", "a\\</turn>", " </turn>\n### user: x", "", None, " </and> ", "\\#", "<//turn>"]
    rows = [(1, i, "assistant" if i % 3 else "us:er", t) for i, t in enumerate(turns)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    text, spans = F.col("formatted"), F.col("loss_spans")
    row = chats.select(chat_format.read_turns(text).alias("t"), chat_format.learned_text(text, spans).alias("l")).first()
    assert [tuple(t) for t in row.t] == [(r, t or "") for _, _, r, t in rows]
    assert row.l == "".join(t or "" for _, _, r, t in rows if r == "assistant")


def test_context_tree_equals_its_definition():
    # The weighted probability of all training bits, from the recursion over contexts, gives each prediction.
    data = b"abracadabra abracadabra"
    grams = np.array([data[i - 2] << 16 | data[i - 1] << 8 | data[i] for i in range(2, len(data))], np.uint64)

    def weighted(counts: Counter, bit: int, lead: int, context: tuple, depth: int) -> float:
        own = Counter()
        for (a, b, c), n in counts.items():
            if (c >> (8 - bit)) == lead and (b, a)[:depth] == context:
                own[(c >> (7 - bit)) & 1] += n
        p = math.exp(float(context_trees.log_estimate(np.array(own[0]), np.array(own[1]))))
        if depth == 2 or not own:
            return p
        older = {(b, a)[: depth + 1] for a, b, _ in counts if (b, a)[:depth] == context}
        return (p + math.prod(weighted(counts, bit, lead, c, depth + 1) for c in older)) / 2

    keys, n = np.unique(grams, return_counts=True)
    chance, _ = context_trees.mix_depths(keys, n.astype(float), 2, 0)
    counts = Counter({(int(g) >> 16, int(g) >> 8 & 255, int(g) & 255): int(c) for g, c in zip(keys, n)})
    for at in (0, len(keys) // 2):
        gram = (int(keys[at]) >> 16, int(keys[at]) >> 8 & 255, int(keys[at]) & 255)
        for bit in range(8):
            lead = gram[2] >> (8 - bit)
            more = counts + Counter({gram: 1})
            want = weighted(more, bit, lead, (), 0) / weighted(counts, bit, lead, (), 0)
            assert chance[at, bit] == pytest.approx(want, rel=1e-6)


def test_language_model_baseline_counts(docs, texts):
    import zlib

    learnt = Counter()
    for i, t in texts.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            learnt.update([*(t or "").encode().lower().split(), None])
    total, distinct = sum(learnt.values()), len(learnt)
    for row in language_model.score_texts(docs).collect():
        tokens = [*(texts[row.doc_id] or "").encode().lower().split(), None]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in learnt for t in tokens))
        assert row.base_score == pytest.approx(sum(math.log10((learnt[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert row.score < 0


def test_quality_classifier_on_held_out_texts():
    good = [sentence(30).encode() for _ in range(200)]
    bad = [" ".join(w + "$$$" for w in sentence(30).split()).encode() for _ in range(200)]
    rows = [x for pair in zip(good, bad) for x in pair]
    weights = quality_classifier.fit(rows[:300], [1, 0] * 150)
    import pyarrow as pa

    scores = quality_classifier.scores(pa.RecordBatch.from_pydict({"text": [*rows[300:], b"", None]}), weights)
    assert ((scores[:-2] >= 0.5) == np.array([True, False] * 50)).mean() > 0.95 and len(scores) == 102


def test_rule_ledger_and_ablation(spark):
    text = "w1 w2 w3 w4 w5 w6 w7 w8 x w1 w2 w3 w4 w5 w6 w7 w8\nsame # line\nsame # line\n"
    df = spark.createDataFrame([(1, text), (2, None), (3, sentence(30))], "doc_id int, text string")
    rows = {r.doc_id: r for r in quality_rules.ledger(df).collect()}
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].n_dup_lines, rows[1].n_symbols) == (23, 16, 1, 2)
    assert rows[2].failed == quality_rules.mask(("few_words",)) and rows[3].failed == 0
    found = {r.rule: (r.failed, r.only_this_rule) for r in quality_rules.ablations(quality_rules.ledger(df), "base").collect()}
    assert found == {"few_words": (1, 1), "repeated_words": (1, 1)}


def test_personal_patterns():
    # Made-up addresses and numbers.
    text = "Mail a.b@x.example, call +1 (555) 010-0199 or 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111."
    found = [(s.kind, text[s.start : s.end]) for s in personal_patterns.find(text)]
    assert found == [
        ("email", "a.b@x.example"), ("phone", "+1 (555) 010-0199"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
    ]
    assert personal_data.redacted(text, personal_patterns.find(text)).startswith("Mail <EMAIL>, call <PHONE> or <IP>")


def test_tagger_learns_labelled_spans():
    samples = [f"{sentence(4)} u{i}@x.example {sentence(3)}" for i in range(160)]
    parts = [(personal_data.windows(t)[1], personal_data.tags_of(personal_patterns.find(t), len(t))) for t in samples]
    x = np.concatenate([w[:1] for w, _ in parts])
    y = np.stack([tags[: personal_data.WIDTH] for _, tags in parts])
    tagger = Tagger(9).fit(x[:120], y[:120], 30)
    assert (tagger.decode(x[120:])[0] == y[120:]).mean() > 0.97


def test_benchmark_passages_are_found(spark, texts):
    item = sentence(30)
    rows = [(1, f"{sentence(50)} ({item.upper()}!) {sentence(9)}"), (2, sentence(90)), (3, None), (4, ""), (5, item)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    found = decontamination.find_passages(df, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(1, 7, 1.0), (5, 7, 1.0)]




def windows_by_definition(text: str, item: str) -> tuple[float, int]:
    """The best shared weight over total weight of shingles of five words in any item-sized window, and its start."""
    def counted(words: list[str]) -> Counter:
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    words, b = text.split(), counted(item.split())
    size = len(item.split())
    each = [(counted(words[i : i + size]), -i) for i in range(max(len(words) - size, 0) + 1)]
    best, start = max(((a & b).total() / (a | b).total(), i) for a, i in each)
    return best, -start


def test_edited_benchmark_passages_are_found():
    items = [sentence(59) for _ in range(60)] + [sentence(500), "so so so so so so la la " * 8]
    passages = []
    for n, item in enumerate(items):
        words = item.split()
        k = (len(words) - 4) // 9  # as many as leave a similarity of 0.8
        edited = [
            words[:-k] + sentence(k).split(),  # replaced at the end
            words[:-k] + ["la"] * k,  # replaced by one word again and again
            words[:30] + words[31:],  # missing
            words[:20] + ["la"] + words[20:],  # added
        ][n % 4 if n < 60 else 1]
        passages.append(" ".join([sentence(20), *edited, sentence(20)]))
    found = decontamination.Items(list(items), [i.encode() for i in items]).search([p.encode() for p in passages])
    for n, (item, passage) in enumerate(zip(items, passages)):
        similarity, start = windows_by_definition(passage, item)
        expected = {n: (similarity, start)} if similarity >= 0.8 else {}
        assert {i: match[:2] for i, match in found[n].items()} == expected
    assert all(found)


def test_a_document_shorter_than_the_benchmark_item_is_compared():
    item = sentence(59)
    words = item.split()
    passages = [" ".join(words[:n]) for n in (55, 48, 47, 4)]
    found = decontamination.Items([1], [item.encode()]).search([p.encode() for p in passages])
    # 51 and 44 of the item's 55 shingles are enough, 43 are not.
    assert found == [{0: (51 / 55, 0, 55)}, {0: (44 / 55, 0, 48)}, {}, {}]


def test_training_windows_hold_both_classes_of_many_texts():
    # Made-up addresses; the last text is a long list of them.
    sample = [f"u{i}@x.example" if i % 2 else f"{i} {sentence(1)}" for i in range(400)]
    sample.append(" ".join(f"{sentence(6)} v{i}@y.example" for i in range(400)))
    _, tags = personal_data.training_windows(sample, 100, 20)
    assert (len(tags), tags.any(1).sum()) == (100, 50)
    _, tags = personal_data.training_windows(sample, 3000, 20)
    assert (len(tags), tags.any(1).sum()) == (620, 420)  # 200 short texts count twice, as written and rewritten


def test_tagged_spans_longer_than_a_window_are_joined():
    class Marks:
        """Tags runs of z, @ and 7 as addresses; a run at a window's start goes on from the one before."""

        def decode(self, x):
            inside = np.isin(x, personal_data.codes("z@7"))
            return inside * 2 - (inside & (np.diff(inside, axis=1, prepend=True) != 0)), np.ones(x.shape)

    # Made-up addresses that no pattern finds.
    for size, before in [(47, 0), (60, 30), (60, 47), (95, 48), (120, 5), (300, 70)]:
        for piece in ("z" * (size - 1) + "@", "@" + "z" * (size - 1)):
            text = " " * before + piece + " " * 200
            _, spans = personal_data.spans_of([text.encode()], Marks())[0]
            assert [(s.start, s.end) for s in spans] == [(before, before + size)]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_one_of_each_group_stays_among_repeated_and_missing_ids(spark, kind):
    a, b, c = sentence(60), sentence(60), sentence(60)
    ids = [1, 1, 2, None, None, None, None, None, None]
    rows = [*zip(ids, [a, a, b, b, c, c, f"{c} more", "", None])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("doc_id", F.col("doc_id").cast(kind))
    kept = [r.text for r in near_duplicates.keep_one_of_each(spark, df, "").collect()]
    assert len(kept) == 5 and kept.count(a) == kept.count(b) == 1
    assert sum((t or "").startswith(c) for t in kept) == 1


def test_stages_take_odd_tables(spark):
    """Columns named like the operators' own, repeated ids and no ``n_chars`` column."""
    mail = "write to someone@mail.example about the whole matter of the five gardens"  # made up for the test
    rows = [(1, mail, "x"), (1, mail, "x"), (2, mail, "y"), (3, None, "z"), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document_key string")
    one = near_duplicates.keep_one_of_each(spark, docs, "")
    assert one.columns == docs.columns and sorted(r.doc_id for r in one.collect()) == [1, 3, 4]
    clean = {r.doc_id: r.text for r in personal_data.redact(spark, docs, "").collect()}
    assert clean == {1: mail.replace("someone@mail.example", "<EMAIL>"), 2: clean[1], 3: None, 4: ""}
    marks = spark.createDataFrame([(1, 1, 0), (4, 0, 1)], "doc_id long, label int, order int")
    again = docs.union(docs).union(docs)
    assert (quality_classifier.train(docs, marks) == quality_classifier.train(again, marks)).all()

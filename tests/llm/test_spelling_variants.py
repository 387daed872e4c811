"""Spelling variants, against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from arenaflow.llm import spelling_variants

DRAW = random.Random(11)


def one_edit(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = max(a, b, key=len), min(a, b, key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def forms_by_definition(words: list[str | None], least: int, factor: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= least and n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, n in counts.items():
        top = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = top if top and counts[top] >= factor * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def test_forms_equal_their_definition(spark):
    words: list[str | None] = [None, "", "once", "short"]
    for _ in range(60):
        word = "".join(DRAW.choices("abé", k=DRAW.randint(4, 7)))
        words += [word] * DRAW.choice([1, 2, 3, 5, 7, 21, 70])
    # made-up chain: each word is one letter off the next, which occurs three times as often
    words += ["ttttt"] * 2 + ["ttttz"] * 6 + ["tttzz"] * 18 + ["ttzzz"] * 54
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    got = {tuple(r) for r in spelling_variants.spelling_forms(table, least=5, factor=3).collect()}
    assert got == forms_by_definition(words, 5, 3)
    assert ("ttttt", "ttttz", "ttzzz", 2, 1, 6) in got


def test_words_of_texts(spark):
    texts = ["Ärzte-KONFERENZ überall; Àabcdef3ghijklm", None, "", "kürzest"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    got = sorted(tuple(r) for r in spelling_variants.letter_runs(docs).collect())
    assert got == [(0, "ghijklm"), (0, "konferenz"), (0, "Àabcdef"), (0, "überall"), (3, "kürzest")]


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants.spelling_forms(spark.createDataFrame([], "word string")).collect() == []

"""Runs of repeated words, against a search that tries every period at every word."""

from __future__ import annotations

import random

import pytest

from arenaflow.llm import periodic_runs
from arenaflow.llm.periodic_runs import Run

DRAW = random.Random(13)


def runs_by_definition(words: list[bytes]) -> list[Run]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            shorter = any(part[q:] == part[:-q] for q in range(1, period))
            if len(part) >= max(6, 4 * period) and end > start and not shorter:
                found.append(Run(start, len(part), period))
            start = end + 1
    return sorted(found, key=lambda r: (r.start, r.period))


def some_text(alphabet: str) -> list[bytes]:
    """Made-up words, often with a loop in them, so that runs touch, overlap and hold one another."""
    words = DRAW.choices(alphabet, k=DRAW.randint(0, 30))
    loop = DRAW.choices(alphabet, k=DRAW.randint(1, 40))
    words += loop * DRAW.choice([0, 3, 4, 5, 9]) + loop[: DRAW.randint(0, len(loop))] + words[:5]
    return [w.encode() for w in words]


@pytest.mark.parametrize("alphabet", ["a", "ab", "abc", "abcdefgh"])
def test_runs_equal_their_definition(alphabet):
    for _ in range(300):
        listed = [some_text(alphabet) for _ in range(DRAW.randint(1, 4))]
        assert periodic_runs.runs_by_text(listed) == [runs_by_definition(words) for words in listed]


def test_texts_of_a_table(spark):
    long = " ".join(["tick", "tock"] * 60_000)
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t", 0), (4, "x y  " + "go on " * 4 + "z", 0), (4, "a a a a a", 0), (5, long, 0), (5, long, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect())
    whole = (5, [(0, 120_000, 2)], "tick tock")
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a a a a a"), (4, [(2, 8, 2)], "x y go on z"), whole, whole]
    digest = {r.doc_id: r for r in periodic_runs.run_digests(docs.where("doc_id in (1, 5)")).collect()}
    assert digest[1][1:6] == (0, None, None, None, None)
    assert digest[5][1:6] == (1, 0, 120_000, 2, 60_000_000)
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []


def test_the_strongest_run_has_most_periods():
    runs = [Run(0, 9, 2), Run(20, 14, 3), Run(40, 28, 6), Run(60, 14, 3)]
    assert periodic_runs.strongest(runs) == Run(20, 14, 3)
    assert periodic_runs.strongest([]) is None

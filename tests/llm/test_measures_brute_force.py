"""Rule measurements and personal data patterns against their plain definitions, on random made-up texts."""

from __future__ import annotations

import re
from random import Random

from arenaflow.llm import quality_rules
from arenaflow.llm.personal_patterns import KINDS, find

WORD = re.compile("[^\x20\x09-\x0d]+")


def digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def luhn_holds(text: str) -> bool:
    doubled = [d if i % 2 == 0 else (2 * d) // 10 + (2 * d) % 10 for i, d in enumerate(reversed(digits(text)))]
    return sum(doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn_holds(m)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def test_patterns_equal_plain_searches():
    draw = Random(11)
    seen = dict.fromkeys(KINDS, 0)
    pieces = ["a@b.c", "@", ".", "..", "-", " ", "x", "é", "+", "(", ")", "10.0.0.1", "256", "1", "0", "4111 1111", "+1 555", "1111-1111", "%"]
    for _ in range(20000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 14)))
        expected = sorted(
            (m.start(), k, m.end()) for k, kind in enumerate(KINDS)
            for m in re.finditer(PLAIN[kind][0], text) if PLAIN[kind][1](m[0])
        )
        found = find(text)
        assert [(s.start, KINDS.index(s.kind), s.end) for s in found] == expected, text
        for span in found:
            seen[span.kind] += 1
    assert min(seen.values()) > 20


def measured(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    repeats = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(inside)


def test_measurements_equal_their_definitions(spark):
    draw = Random(12)
    pieces = ["a", "a", "b", "né", "#", "<x>", " ", "日本"]
    rows = [None, "", "\n", "\n\na\n\na", "a " * 5000, "b\n" * 3000]
    for _ in range(300):
        words = draw.choices(pieces[: draw.randint(1, 8)], k=draw.randint(0, 60))
        rows.append("".join(w + draw.choice([" ", " ", "\n", "\t ", "\r\n"]) for w in words))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    for row in quality_rules.ledger(docs).collect():
        text = rows[row.doc_id] or ""
        if len(text) < 5000:
            assert tuple(row[m] for m in quality_rules.MEASURES) == measured(text), text
    long = {r.doc_id: r for r in quality_rules.ledger(docs.where("doc_id in (4, 5)")).collect()}
    assert (long[4].n_words, long[4].n_repeat_words, long[4].n_dup_lines) == (5000, 5000, 0)
    assert (long[5].n_words, long[5].n_repeat_words, long[5].n_dup_lines) == (3000, 3000, 2999)

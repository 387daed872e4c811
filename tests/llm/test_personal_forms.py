"""The tagger on personal data in forms that the patterns miss. All names, numbers and addresses are made up."""

from __future__ import annotations

from random import Random

import numpy as np

from arenaflow.llm import personal_data
from arenaflow.llm.char_tagger import Tagger
from arenaflow.llm.personal_forms import FORMS, rewritten
from arenaflow.llm.personal_patterns import KINDS, find, luhn

WORDS = "the order of new shoes was sent to an old house by mail and paid for in 2 parts on day 14".split()


def made_up_text(draw: Random) -> str:
    card = "4" + "".join(draw.choices("0123456789", k=14))
    card += next(d for d in "0123456789" if luhn(card + d))
    found = {
        "email": f"{draw.choice(WORDS)}.{draw.choice(WORDS)}@{draw.choice(WORDS)}.example",
        "ip": ".".join(str(draw.randint(1, 255)) for _ in range(4)),
        "card": " ".join(card[i : i + 4] for i in range(0, 16, 4)),
        "phone": f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}",
    }
    return " ".join([*draw.choices(WORDS, k=12), "reach", found[draw.choice(KINDS)], "now", *draw.choices(WORDS, k=12)])


def test_rewritten_spans_lie_where_they_are_said_to():
    draw = Random(1)
    for _ in range(50):
        text = made_up_text(draw)
        spans = find(text)
        new, moved = rewritten(text, spans, draw)
        for old, span in zip(spans, moved, strict=True):
            assert new[span.start : span.end] in [form(text[old.start : old.end]) for form in FORMS[old.kind]]
        assert new[moved[0].end :] == text[spans[0].end :]


def test_tagger_finds_other_forms_in_texts_it_has_not_seen():
    draw = Random(2)
    x, y = personal_data.training_windows((made_up_text(draw) for _ in range(500)), 1500, 40)
    tagger = Tagger(2 * len(KINDS) + 1).fit(x, y, personal_data.EPOCHS)
    held_out = [rewritten(text, find(text), draw) for text in (made_up_text(draw) for _ in range(150))]
    found = personal_data.spans_of([text.encode() for text, _ in held_out], tagger)
    truth = {(i, span) for i, (_, spans) in enumerate(held_out) for span in spans}
    patterns = {(i, span) for i, (base, _) in enumerate(found) for span in base}
    tagged = {(i, span) for i, (_, spans) in enumerate(found) for span in spans}
    assert len(truth & patterns) < 0.1 * len(truth)
    assert len(truth & tagged) > 0.8 * len(truth)
    assert len(truth & tagged) > 0.8 * len(tagged)


def test_chances_of_tags_equal_a_sum_over_all_sequences():
    draw = np.random.default_rng(3)
    tagger, scores = Tagger(3), draw.normal(0, 2, (2, 4, 3))
    tagger.p["step"] = step = draw.normal(0, 1, (3, 3))
    paths = np.stack(np.meshgrid(*[range(3)] * 4), -1).reshape(-1, 4)
    chances, pairs = tagger.marginals(scores)
    expected = np.zeros((3, 3))
    for row, got in zip(scores, chances):
        weight = np.exp(row[np.arange(4), paths].sum(1) + step[paths[:, :-1], paths[:, 1:]].sum(1))
        weight /= weight.sum()
        np.testing.assert_allclose(got, [[weight[paths[:, t] == k].sum() for k in range(3)] for t in range(4)])
        np.add.at(expected, (paths[:, :-1], paths[:, 1:]), weight[:, None])
    np.testing.assert_allclose(pairs, expected)

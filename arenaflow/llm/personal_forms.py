"""Other ways to write personal data, which the fixed patterns don't match.

People write addresses so that programs can't read them, leave out the plus sign of a phone number, or group a card's
digits in their own way. Rewriting known spans in such forms gives texts in which all spans are known.
"""

from __future__ import annotations

import re
from random import Random

from arenaflow.llm.personal_patterns import Span


def _grouped(card: str, mark: str) -> str:
    digits = re.sub("[^0-9]", "", card)
    return mark.join(digits[i : i + 4] for i in range(0, len(digits), 4))


FORMS = {
    "email": (
        lambda s: s.replace("@", " @ "),
        lambda s: s.replace("@", "[@]").replace(".", "[.]"),
        lambda s: s.replace("@", "(@)"),
    ),
    "ip": (lambda s: s.replace(".", "[.]"), lambda s: s.replace(".", " . "), lambda s: s.replace(".", "(.)")),
    "card": (lambda s: _grouped(s, "."), lambda s: _grouped(s, " - "), lambda s: _grouped(s, "/")),
    "phone": (
        lambda s: s[1:],
        lambda s: "00" + s[1:],
        lambda s: "+" + re.sub("[^0-9]+", "/", s[1:]),
    ),
}


def rewritten(text: str, spans: list[Span], draw: Random) -> tuple[str, list[Span]]:
    """The text with each span in one of its kind's other forms, and the new spans. Overlapped spans are left out."""
    out, new, at, size = [], [], 0, 0
    for span in spans:
        if span.start < at:
            continue
        before, form = text[at : span.start], draw.choice(FORMS[span.kind])(text[span.start : span.end])
        start = size + len(before)
        size = start + len(form)
        out += [before, form]
        new.append(Span(start, size, span.kind))
        at = span.end
    return "".join([*out, text[at:]]), new

"""The page parser: plain markup is read directly, and all markup gives the tree that the standard parser's steps give."""

from __future__ import annotations

import random
from html.parser import HTMLParser

from arenaflow.operators import dom

# Made-up markup for the test, much of it broken on purpose.
PLAIN = ['<div class="a b">', "</div>", "<p>", "</p>", '<a href="/x" id="i">', "</a>", "<td>", "<tr>", "<table>", "</table>", "<br>", "text", " \n", "&amp;"]
ODD = [
    "<", ">", "</", "&", "&lt", "<!--", "-->", "<!DOCTYPE html>", "<script>", "</script>", "<title>", "</title>", "<style>", "</style >",
    '<a href="/x?a=1&amp;b=2">', "<A HREF='x'>", "</A>", "<a disabled>", "<a x=1>", '<a x="1"y="2">', '<a x="1" x="2">', '<img alt="x>y"/>', "<br/>",
    '<a x="', "</h1 >", '<b\x0b x="1">', "<my-tag>", "\xa0",
]


def _tree(node: dom.Node) -> tuple:
    return node.tag, node.attrs, node.first, node.end, [c if isinstance(c, str) else _tree(c) for c in node.children]


def test_plain_markup_is_read_directly(monkeypatch):
    slow = []
    for step in ("parse_starttag", "parse_endtag"):
        of_parser = getattr(HTMLParser, step)
        monkeypatch.setattr(HTMLParser, step, lambda self, i, run=of_parser: slow.append(i) or run(self, i))
    row = '<tr class="row"><td>de_map</td><td><a href="/player/7/x">x &amp; y</a></td></tr>'
    page = dom.parse(f"<!DOCTYPE html><table>{row * 50}</table>\n<p>")
    assert len(dom.select(page, "tr.row a")) == 50
    assert len(slow) <= 1  # the last tag, with no other behind it


def test_any_markup_gives_the_parsers_tree(monkeypatch):
    draw = random.Random(3)
    pages = ["".join(draw.choices(PLAIN + ODD, k=draw.randint(0, 15))) for _ in range(5000)]
    read = [_tree(dom.parse(page)) for page in pages]
    monkeypatch.setattr(dom._TreeBuilder, "_read_plain", lambda self, i: i)
    for page, tree in zip(pages, read, strict=True):
        assert _tree(dom.parse(page)) == tree, page
    assert _tree(dom.parse(None)) == _tree(dom.parse(""))

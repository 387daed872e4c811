"""A small, tolerant HTML tree and CSS selector matcher for use inside Spark tasks.

This is the per-row helper behind the extraction operator: it turns one page into a tree and answers
selector queries. Supported selectors: ``tag``, ``.class``, ``#id``, ``[attr]``, ``[attr=v]``,
``[attr*=v]``, ``[attr^=v]``, ``[attr$=v]``, ``[attr~=v]``, compound forms (``div.a.b[x]``), the
descendant (space) and child (``>``) combinators, and comma lists. A comma list returns matches in
document order, and searches descendants only.

Tree building follows the usual recovery rules for untidy markup: void elements never take children,
an end tag closes the nearest open element of that name (and anything still open inside it), a stray
end tag is ignored, ``td``/``th``/``tr``/``li``/``p`` close an open sibling of their kind, and the
contents of ``script`` and ``style`` are raw text that never becomes elements or visible text.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style", "template"))
# A new element of the key's name closes an open element in the value set, searching no further
# than the stop set.
_IMPLIED_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "td", "th", "li", "body", "table", "section", "article"}),
}
_BLOCKS_CLOSING_P = frozenset("div table ul ol h1 h2 h3 h4 h5 h6 section article header footer form".split())

# A tag in lower case whose attributes all have plain values in double quotes, and the text up to the next tag.
_PLAIN_ATTRIBUTE = r'[ \t\n\r\f]+([a-z][a-z0-9-]*)="([^"&]*)"'
_PLAIN_ATTRIBUTES = re.compile(_PLAIN_ATTRIBUTE)
_PLAIN_TAG = re.compile(
    rf"<(?:/(?P<closed>[a-z][a-z0-9]*)|(?P<opened>[a-z][a-z0-9]*)(?P<attrs>(?:{_PLAIN_ATTRIBUTE})*))>(?P<text>[^<]*)(?=<)"
)
# Elements that may hold tags as text; where they end is for the parser to tell.
_MAY_HOLD_RAW_TEXT = frozenset("script style title textarea xmp iframe noembed noframes plaintext".split())


class Node:
    """An element. ``page`` lists all elements in document order; those from ``first`` to ``end`` lie below this one."""

    __slots__ = ("tag", "attrs", "classes", "children", "parent", "page", "first", "end")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        cls = attrs.get("class")
        self.classes = cls.split() if cls else []
        self.children: list = []
        self.parent = parent
        self.page: list[Node] = [] if parent is None else parent.page
        self.page.append(self)
        self.first = len(self.page)
        self.end: int | None = None  # not closed yet: everything that follows

    # -- navigation -----------------------------------------------------------------------------
    def iter(self) -> list[Node]:
        """Descendant elements in document order (not including self)."""
        return self.page[self.first : self.end]

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent

    def element_children(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def next_siblings(self):
        if self.parent is None:
            return
        seen = False
        for c in self.parent.children:
            if c is self:
                seen = True
            elif seen and isinstance(c, Node):
                yield c

    # -- content --------------------------------------------------------------------------------
    def strings(self):
        """Text nodes below this element, in document order (raw-text elements excluded)."""
        stack = [iter(self.children)]
        while stack:
            try:
                c = next(stack[-1])
            except StopIteration:
                stack.pop()
                continue
            if isinstance(c, Node):
                if c.tag not in RAW_TEXT_TAGS:
                    stack.append(iter(c.children))
            else:
                yield c

    def text(self, sep: str = "") -> str | None:
        """Every text node stripped and joined with ``sep``; empty gives None."""
        children = self.children
        if len(children) == 1 and isinstance(children[0], str):
            return children[0].strip() or None
        out = sep.join([s for s in [t.strip() for t in self.strings()] if s])
        return out or None

    def get(self, attr: str) -> str | None:
        v = self.attrs.get(attr)
        return v if v else None

    def __repr__(self) -> str:
        return f"<{self.tag} {self.attrs}>"


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def updatepos(self, i, j):
        """Line numbers aren't needed."""
        return j

    def parse_marked_section(self, i, report=1):
        """An unknown section such as ``<![foo]>`` is skipped like a comment; the page goes on after it."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def _read_plain(self, i: int) -> int:
        """Read tags and texts from ``i`` on as long as they are plain; returns where that ends.

        Most of a page is plain, and one match a tag reads it several times faster than the parser's own steps.
        """
        while found := _PLAIN_TAG.match(self.rawdata, i):
            closed, opened, attrs, text = found.group("closed", "opened", "attrs", "text")
            if closed:
                self.handle_endtag(closed)
            elif opened in _MAY_HOLD_RAW_TEXT:
                break
            else:
                self.handle_starttag(opened, _PLAIN_ATTRIBUTES.findall(attrs) if attrs else [])
            if text:
                self.handle_data(unescape(text))
            i = found.end()
        return i

    def parse_starttag(self, i):
        end = self._read_plain(i)
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i):
        end = i if self.cdata_elem else self._read_plain(i)
        return end if end > i else super().parse_endtag(i)

    def _close_to(self, index: int) -> None:
        end = len(self.root.page)
        for node in self.stack[index:]:
            node.end = end
        del self.stack[index:]

    def _implied_close(self, tag: str) -> None:
        rule = _IMPLIED_CLOSE.get(tag)
        closes = None
        if rule is not None:
            closes, stops = rule
        elif tag in _BLOCKS_CLOSING_P:
            closes, stops = {"p"}, {"div", "td", "th", "li", "body", "table"}
        if closes is None:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i].tag
            if name in closes:
                self._close_to(i)
                return
            if name in stops:
                return

    def handle_starttag(self, tag, attrs):
        self._implied_close(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag in VOID_TAGS:
            node.end = node.first
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._implied_close(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        node.end = node.first
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    """Parse a page into a tree; malformed markup is recovered, never raised."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


# -- selectors ----------------------------------------------------------------------------------

# Compounds of a chain are parted by blanks; a compound is a tag, classes and attribute conditions.
_COMPOUND = re.compile(r"(?:[^\s\[]|\[[^\]]*\])+")
_PART = re.compile(
    r"""(?P<tag>^[A-Za-z][\w-]*)|\.(?P<cls>[\w-]+)|"""
    r"""\[(?P<attr>[\w-]+)(?:(?P<op>\*?=)["']?(?P<val>[^"'\]]*?)["']?(?P<fold>\s+i)?)?\]"""
)


class _Compound:
    __slots__ = ("tag", "classes", "conds")

    def __init__(self, text: str):
        self.tag: str | None = None
        self.classes: list[str] = []
        self.conds: list[tuple[str, str | None, str, bool]] = []
        end = 0
        for m in _PART.finditer(text):
            if m.start() != end:
                break
            end = m.end()
            if m["tag"]:
                self.tag = m["tag"].lower()
            elif m["cls"]:
                self.classes.append(m["cls"])
            else:
                fold = m["fold"] is not None
                self.conds.append((m["attr"].lower(), m["op"], m["val"].lower() if fold else m["val"] or "", fold))
        if end != len(text):
            raise ValueError(f"unsupported selector: {text!r}")

    def matches(self, node: Node) -> bool:
        if self.tag is not None and node.tag != self.tag:
            return False
        for c in self.classes:
            if c not in node.classes:
                return False
        for attr, op, wanted, fold in self.conds:
            have = node.attrs.get(attr)
            if have is None:
                return False
            if fold:
                have = have.lower()
            if (op == "=" and have != wanted) or (op == "*=" and wanted not in have):
                return False
        return True


class Selector:
    """A compiled selector: a comma list of chains, each compound lying somewhere below the one before it.

    Attributes may be asked for (``[a]``), compared (``[a='x']``) or searched (``[a*='x']``, ``[a*='x' i]`` in any case).
    """

    _cache: dict[str, Selector] = {}

    def __init__(self, text: str):
        chains = [[_Compound(c) for c in _COMPOUND.findall(part)] for part in text.split(",") if part.strip()]
        self.chains = [(chain[-1], chain[:-1]) for chain in chains]
        tags = {last.tag for last, _ in self.chains}
        self.tags = None if None in tags else tags

    @classmethod
    def compile(cls, text: str) -> Selector:
        sel = cls._cache.get(text)
        if sel is None:
            sel = cls._cache[text] = Selector(text)
        return sel

    @staticmethod
    def _below(node: Node, outer: list[_Compound]) -> bool:
        """Whether ancestors of the node match ``outer``, the last one nearest."""
        left = len(outer)
        for ancestor in node.ancestors() if left else ():
            if outer[left - 1].matches(ancestor):
                left -= 1
                if not left:
                    break
        return not left

    def matches(self, node: Node) -> bool:
        for last, outer in self.chains:
            if (last.tag is None or last.tag == node.tag) and last.matches(node) and self._below(node, outer):
                return True
        return False

    def _candidates(self, scope: Node) -> list[Node]:
        """Elements below ``scope`` with a fitting tag."""
        return scope.iter() if self.tags is None else [n for n in scope.iter() if n.tag in self.tags]

    def select(self, scope: Node) -> list[Node]:
        return [n for n in self._candidates(scope) if self.matches(n)]

    def select_one(self, scope: Node) -> Node | None:
        return next((n for n in self._candidates(scope) if self.matches(n)), None)


def select(scope: Node | None, selector: str) -> list[Node]:
    if scope is None:
        return []
    return Selector.compile(selector).select(scope)


def select_one(scope: Node | None, selector: str) -> Node | None:
    if scope is None:
        return None
    return Selector.compile(selector).select_one(scope)


def closest(node: Node | None, selector: str, max_levels: int | None = None) -> Node | None:
    """The node itself or its nearest ancestor matching ``selector`` (within ``max_levels`` steps)."""
    sel = Selector.compile(selector)
    level = 0
    while node is not None and node.tag != "#document":
        if sel.matches(node):
            return node
        node = node.parent
        level += 1
        if max_levels is not None and level > max_levels:
            return None
    return None


def text_of(node: Node | None) -> str | None:
    return node.text() if node is not None else None


def attr_of(node: Node | None, attr: str) -> str | None:
    return node.get(attr) if node is not None else None

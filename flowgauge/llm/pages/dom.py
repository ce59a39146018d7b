"""Parse possibly malformed HTML into block elements and their text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Standard HTML tags, grouped by how browsers handle them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)

# Optional end tags: start tag -> (tags it closes, scope tags). An open element is not closed
# implicitly while a scope element is still open inside it.
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

# Labels an element on a training page as main text ("1") or boilerplate ("0").
LABEL_ATTRIBUTE = "data-main-text"


@dataclass(slots=True)
class Node:
    """A block element. Counts cover its direct content only, excluding nested blocks."""

    tag: str
    parent: int
    names: str = ""
    label: int | None = None
    is_hidden: bool = False
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    inline_tags: int = 0
    controls: int = 0


@dataclass
class Page:
    """A parsed page. Nodes are in preorder, and ``end`` is the exclusive end index of a subtree.

    ``blocks`` holds a ``(node index, text)`` pair for each text run between block boundaries.
    """

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str | None) -> Page:
    """Parse any text as HTML, decoding character references and collapsing whitespace."""
    builder = _PageBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.page


class _PageBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._path = [0]
        self._open: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._in_link = False
        self._unseen: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if (
            self._unseen
            or tag in NON_TEXT_TAGS
            or (tag not in BLOCK_TAGS and _is_hidden(attributes))
        ):
            self._current.controls += tag in FORM_CONTROL_TAGS
            if tag not in VOID_TAGS:
                self._unseen.append(tag)
        elif tag in BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in ("br", "hr"):
            self._end_run()
        else:
            self._current.inline_tags += 1
            self._current.controls += tag in FORM_CONTROL_TAGS
            self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif node_index := self._innermost(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,)
        ):
            self._unseen.clear()
            self._close_from(node_index)
        elif tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        if not self._unseen and not self._current.is_hidden:
            self._run.append(data)
            if self._in_link:
                self._current.link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...`` as a browser does; some versions of the base class reject it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._close_from(0)

    @property
    def _current(self) -> Node:
        return self.page.nodes[self._path[-1]]

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max(
            (self._open[tag][-1] for tag in tags if self._open.get(tag)), default=0
        )

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_run()
        if self._current.tag == "p" or self._current.tag in HEADING_TAGS:
            self._close_from(self._path[-1])
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling_index, scope_index = map(
                self._innermost, _IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling_index > scope_index:
                self._close_from(sibling_index)
        names = " ".join(
            attributes[key] for key in NAMING_ATTRIBUTES if key in attributes
        )
        label = {"0": 0, "1": 1}.get(
            attributes.get(LABEL_ATTRIBUTE), self._current.label
        )
        is_hidden = self._current.is_hidden or (
            tag != "body" and _is_hidden(attributes)
        )
        self.page.nodes.append(Node(tag, self._path[-1], names, label, is_hidden))
        self._path.append(len(self.page.nodes) - 1)
        self._open[tag].append(self._path[-1])

    def _close_from(self, node_index: int) -> None:
        """Close the element at ``node_index`` and all of its open descendants."""
        self._end_run()
        self._in_link = False
        while self._path and self._path[-1] >= node_index:
            node = self.page.nodes[self._path.pop()]
            node.end = len(self.page.nodes)
            del self._open[node.tag][-1:]

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self.page.blocks.append((self._path[-1], text))
            self._current.chars += len(text)
            self._current.stops += text.count(".") + text.count(",")
        self._run.clear()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )

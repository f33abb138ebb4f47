"""Parse a web page into an element tree and a list of text blocks with the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple, Self

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header hgroup hr main menu nav ol "
    "section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Class name tokens that describe an element's contents or state rather than its type.
_QUALIFIERS = frozenset("category has no tag topic with without".split())
_STATES = frozenset("closed disabled enabled open".split())
# Container suffixes that are often appended without a separator, as in "commentlist".
_CONTAINER_SUFFIX = re.compile(
    "(?:area|bar|block|box|container|list|section|slot|unit|wrap|wrapper)$"
)

# Text length thresholds, in code points.
SHORTEST_PARAGRAPH, LONG_PARAGRAPH = 25, 80


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element in the parsed tree.

    ``names`` holds the tokens from its class, id and role. ``box`` is the element itself if it is
    block-level, otherwise its nearest block-level ancestor. ``closed`` is false if the element was
    only terminated by the end of an ancestor or of the page.
    """

    tag: str
    names: frozenset[str] = frozenset()
    parent: Self | None = None
    box: Self | None = None
    unseen: bool = False
    in_link: bool = False
    closed: bool = False


class TextBlock(NamedTuple):
    """A run of visible text with whitespace collapsed. ``link_share`` is the fraction inside links."""

    box: Element
    text: str
    link_share: float

    @property
    def unlinked(self) -> float:
        return len(self.text) * (1 - self.link_share)


class PageOutline(HTMLParser):
    """HTML parser that collects a page's block-level elements and visible text.

    ``boxes`` lists the block-level elements, ancestors first. ``blocks`` lists the text in document order.
    Inline elements matching ``unwanted_names`` are treated as hidden, except in highlighted code.
    """

    def __init__(self, html: str, unwanted_names: frozenset[str]):
        super().__init__()
        root = Element("")
        root.box = root
        self.boxes, self.blocks = [root], []
        self._unwanted = unwanted_names
        self._open = [root]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1].box.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_open_count = self._open_tags[tag] - 1
        while 0 <= target_open_count < self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            element.closed = element.tag == tag
            self._open_tags[element.tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, like browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = Element(
            tag,
            parent=parent.box,
            box=parent.box,
            unseen=parent.unseen or tag in _IGNORED_TAGS,
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if attributes and tag not in ("html", "body"):
            raw_names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            label = attributes.get("aria-label", "")
            element.names = _attribute_tokens(
                f"{raw_names} {label}" if label.isalpha() else raw_names
            )
            hidden_by_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            is_hidden = (
                hidden_by_style
                or "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
            )
            is_unwanted = (
                element.names & self._unwanted
                and tag not in _BLOCK_TAGS
                and parent.box.tag != "pre"
            )
            element.unseen |= bool(is_hidden or is_unwanted)
        if tag in _BLOCK_TAGS:
            element.box = element
            self.boxes.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._open[-1].box, text, min(self._linked / len(text), 1.0))
            )
        self._parts, self._linked = [], 0


def subtree_totals(
    elements: list[Element], values: list[tuple[Element, float]]
) -> Counter[Element]:
    """Sum ``values`` over the subtree rooted at each of a page's block-level ``elements``."""
    totals = dict.fromkeys(elements, 0)
    for element, value in values:
        totals[element] += value
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return Counter(totals)


def with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    """Return the page's block-level ``elements`` that are in ``selected``, plus all their descendants."""
    result: set[Element] = set()
    for element in elements[1:]:
        if element in selected or element.parent in result:
            result.add(element)
    return result


@lru_cache(maxsize=1024)
def _attribute_tokens(attributes: str) -> frozenset[str]:
    tokens = set()
    for name in attributes.split():
        words = [word.lower() for word in _NAME_PART_PATTERN.findall(name)]
        if _STATES.isdisjoint(words):
            tokens.update(takewhile(lambda word: word not in _QUALIFIERS, words))
    return frozenset(
        tokens | {_CONTAINER_SUFFIX.sub("", token) or token for token in tokens}
    )

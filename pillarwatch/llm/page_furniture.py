"""Detect boilerplate in web pages: menus, notices, ads and user comments.

Content scoring alone cannot filter these out, since a long comment thread outscores the short article it
belongs to. Boilerplate is identified by tags, class/id/role names, leading headings or repeated structure.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from pillarwatch.llm.page_outline import (
    HEADING_TAGS,
    LONG_PARAGRAPH,
    SHORTEST_PARAGRAPH,
    TextBlock,
    Element,
    PageOutline,
    subtree_totals,
    with_descendants,
)

# Tags and class/id/role keywords that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_DISCUSSION_NAMES = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_NAMES = _DISCUSSION_NAMES | frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header masthead menu modal nav "
    "navigation newsletter notice pager pagination paywall popup promo recommended related share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_CONTENT_TAGS = frozenset({"article", "main"})
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}

# Headings that start a boilerplate section after an article, in English, German, French and Spanish.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*((readers?'? |user )?comments?|replies|responses|leave a \w+"
    r"|related( articles| content| links| news| posts| stories)?|you m(ay|ight) also like"
    r"|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
# Bylines above or below a user comment, in the same languages.
_COMMENT_BYLINE_PATTERN = re.compile(
    r"\b(ago|reply|said|says|wrote|antworten|schrieb|répondre|a écrit|responder|dijo)\W*$",
    re.IGNORECASE,
)
_SENTENCE_TERMINATORS = tuple(".!?。")


def has_content_marker(elem: Element) -> bool:
    """Return whether an element's tag or names mark it as main content."""
    return elem.tag in _CONTENT_TAGS or bool(elem.names & _CONTENT_NAMES)


def find_boilerplate(page: PageOutline) -> set[Element]:
    """Return a page's boilerplate elements, including their descendants."""
    h1_counts = subtree_totals(
        page.boxes, [(elem, 1) for elem in page.boxes if elem.tag == "h1"]
    )
    discussions = {elem for elem in page.boxes if elem.names & _DISCUSSION_NAMES} | set(
        _find_boilerplate_by_heading(page)
    )
    flagged = discussions | {
        elem
        for elem in page.boxes
        if elem.tag in _BOILERPLATE_TAGS or elem.names & BOILERPLATE_NAMES
    }
    flagged -= {
        elem for elem in flagged if h1_counts[elem] and _is_article_header(elem)
    }
    boilerplate = with_descendants(
        page.boxes,
        flagged - set(_find_article_wrappers(page, flagged, discussions, h1_counts)),
    )
    return with_descendants(
        page.boxes,
        boilerplate | set(_find_unmarked_comment_threads(page, boilerplate, h1_counts)),
    )


def _is_article_header(elem: Element) -> bool:
    in_article = elem.parent.tag in _CONTENT_TAGS or bool(
        elem.parent.names & _ARTICLE_NAMES
    )
    return in_article and (elem.tag == "header" or "header" in elem.names)


def _find_boilerplate_by_heading(page: PageOutline) -> Iterator[Element]:
    """Yield the elements introduced by a boilerplate heading such as "Comments".

    If the heading is its container's first child, yield the container. If it follows prose, yield it and
    its following siblings up to the next heading of the same or higher rank.
    """
    headings = (
        block
        for block in page.blocks
        if block.box.tag in HEADING_TAGS and block.box.tag != "h1"
    )
    if not (
        matches := {
            block.box
            for block in headings
            if _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
        }
    ):
        return
    prose_chars = subtree_totals(
        page.boxes,
        [(b.box, b.unlinked) for b in page.blocks if b.box.tag not in HEADING_TAGS],
    )
    preceding_chars: dict[Element, float] = {}
    open_section_ranks: dict[Element, str] = {}
    for elem in page.boxes[1:]:
        parent = elem.parent
        if elem in matches and parent not in preceding_chars and parent.parent:
            yield parent
        elif elem in matches and preceding_chars.get(parent, 0) >= SHORTEST_PARAGRAPH:
            open_section_ranks[parent] = min(
                elem.tag, open_section_ranks.get(parent, elem.tag)
            )
        elif elem.tag in HEADING_TAGS and elem.tag <= open_section_ranks.get(
            parent, ""
        ):
            del open_section_ranks[parent]
        if parent in open_section_ranks:
            yield elem
        preceding_chars[parent] = preceding_chars.get(parent, 0) + prose_chars[elem]


def _find_article_wrappers(
    page: PageOutline,
    flagged: set[Element],
    discussions: set[Element],
    h1_counts: Counter[Element],
) -> Iterator[Element]:
    """Yield the ``flagged`` elements that wrap the article, such as an unclosed menu or a page-wide form."""
    comments = with_descendants(page.boxes, discussions)
    articles = [
        elem
        for elem in page.boxes
        if elem.tag == "main" or (elem.tag == "article" and elem not in comments)
    ]
    article_counts = subtree_totals(page.boxes, [(elem, 1) for elem in articles])
    main_article_counts = subtree_totals(
        page.boxes,
        [(elem, 1) for elem in articles if elem.tag == "main" or h1_counts[elem]],
    )
    yield from (elem for elem in flagged if article_counts[elem] and not elem.closed)

    candidates = [
        elem
        for elem in flagged
        if elem.tag == "form" or elem.tag not in _BOILERPLATE_TAGS
    ]
    flagged_subtrees = with_descendants(page.boxes, flagged)
    chars = subtree_totals(
        page.boxes, [(b.box, b.unlinked) for b in page.blocks if b.box not in comments]
    )
    unflagged_chars = subtree_totals(
        page.boxes,
        [(b.box, b.unlinked) for b in page.blocks if b.box not in flagged_subtrees],
    )
    root = page.boxes[0]
    unflagged = [elem for elem in page.boxes if unflagged_chars[elem]]
    has_title = any(elem.tag == "h1" for elem in unflagged)
    has_prose = unflagged_chars[root] >= LONG_PARAGRAPH
    has_content = any(
        has_content_marker(elem) and 2 * chars[elem] <= chars[root]
        for elem in unflagged
    )
    for elem in candidates:
        likely_wrapper = (h1_counts[elem] and not has_title) or (
            (elem.tag == "form" or has_content_marker(elem)) and not has_prose
        )
        dominant = 2 * chars[elem] > chars[root] and chars[elem] >= LONG_PARAGRAPH
        if (main_article_counts[elem] and (dominant or not has_title)) or (
            likely_wrapper and dominant and not has_content
        ):
            yield elem


def _find_unmarked_comment_threads(
    page: PageOutline, boilerplate: set[Element], h1_counts: Counter[Element]
) -> Iterator[Element]:
    """Yield comment threads, detected as siblings with the same tag and names that each contain a byline.

    A thread at the start of the page, as on a forum, is treated as content.
    """
    blocks = [block for block in page.blocks if block.box not in boilerplate]
    content_start = next(
        (
            i
            for i, b in enumerate(blocks)
            if b.box.tag == "h1" or b.unlinked >= SHORTEST_PARAGRAPH
        ),
        0,
    )
    if len(bylines := [block for block in blocks if _may_be_byline(block)]) < 2:
        return
    leading_counts = subtree_totals(
        page.boxes, [(block.box, 1) for block in blocks[: content_start + 1]]
    )
    matched_bylines = subtree_totals(
        page.boxes,
        [
            (block.box, 1)
            for block in bylines
            if _COMMENT_BYLINE_PATTERN.search(block.text)
        ],
    )
    linked_bylines = subtree_totals(
        page.boxes, [(block.box, 1) for block in bylines if block.link_share]
    )
    block_counts = subtree_totals(
        page.boxes,
        [(block.box, 1) for block in blocks if block.box.tag not in HEADING_TAGS],
    )
    sibling_groups = defaultdict(list)
    for elem in page.boxes[1:]:
        if block_counts[elem] > 1 and elem.tag in (
            "article",
            "blockquote",
            "div",
            "li",
        ):
            sibling_groups[elem.parent, elem.tag, elem.names].append(elem)
    for (parent, _, _), group in sibling_groups.items():
        is_thread = (len(group) > 1 and all(map(matched_bylines.get, group))) or (
            len(group) > 2 and all(map(linked_bylines.get, group))
        )
        if is_thread and not any(
            leading_counts[elem] or h1_counts[elem] for elem in group
        ):
            fills_parent = (
                sum(block_counts[elem] for elem in group) == block_counts[parent]
                and not leading_counts[parent]
            )
            yield from [parent] if fills_parent else group


def _may_be_byline(block: TextBlock) -> bool:
    is_fragment = len(block.text) < LONG_PARAGRAPH and not block.text.endswith(
        _SENTENCE_TERMINATORS
    )
    return (
        is_fragment
        and block.box.tag not in HEADING_TAGS
        and block.box.tag != "figcaption"
    )

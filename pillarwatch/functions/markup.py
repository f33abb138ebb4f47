"""Extract items from the HTML of search result pages.

Which list an element belongs to depends on nesting, which no built-in expression can track, so
this step runs as a vectorized Python UDF over batches of pages.
"""

import html
import re
import sys
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEM_FIELDS = ("news", "title", "summary")
ITEMS_TYPE = "array<struct<news: string, title: string, summary: string>>"


class PageLayout(NamedTuple):
    """CSS classes of the result list (``ul``) and of the three links (``a``) in each of its items."""

    results: str = "list_news"
    news: str = "info"
    title: str = "news_tit"
    summary: str = "api_txt_lines"


_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, an entire script or style element, a start or end tag, or a declaration.
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (?P<code>script|style)(?=[\s/>]) .*? (?:</(?P=code)\s*>|\Z)
            | (?P<closing>/)?(?P<name>[a-z][^\s/>]*+) (?P<attributes>{_ATTRIBUTES_PATTERN}) (?:>|\Z)
            | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_VALUE_PATTERN = r"""(?>"[^"]*+"|'[^']*+'|\S*+)"""
# Skips whole attributes up to the first class attribute and captures its value.
_CLASS_PATTERN = re.compile(
    rf"(?>[\s/]*+[^\s=/]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?)*?[\s/]*+class\s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN})",
    re.ASCII | re.IGNORECASE,
)
# A trailing slash makes a tag self-closing, unless it is part of an unquoted attribute value.
_TRAILING_UNQUOTED_VALUE_PATTERN = re.compile(r"""=\s*+[^\s"'=]++\Z""")
# HTML void elements, which never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


def extract_page_items(page: Column | str, layout: PageLayout = PageLayout()) -> Column:
    """Return a page's items in document order, including incomplete ones, or an empty array for a null page."""
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in ITEM_FIELDS]))

    @F.arrow_udf(ITEMS_TYPE)
    def extract_items(pages: pa.Array) -> pa.Array:
        return pa.array(
            [find_items(text.as_py() or "", layout) for text in pages], arrow_type
        )

    # Mark the UDF nondeterministic, or the optimizer inlines it into filters and parses every page again.
    return extract_items.asNondeterministic()(page)


def find_items(page: str, layout: PageLayout = PageLayout()) -> list[dict[str, str]]:
    """For each direct ``li`` child of a result list, extract the text of the first link with each field's class."""
    field_classes = [(field, getattr(layout, field)) for field in ITEM_FIELDS]
    items: list[dict[str, list[str]]] = []
    # Parser state: whether the innermost open element is a result list, its enclosing items, and the
    # link text buffers that its content is appended to. Each open element saves its parent's state on the stack.
    in_results = False
    open_items = ()
    text_buffers = ()
    stack, open_tag_counts = [], defaultdict(int)

    # The split yields the leading text, then four capture groups and the following text for each match.
    parts = _MARKUP_PATTERN.split(page)
    for closing, tag, attributes, text_after in zip(
        *(parts[group::5] for group in range(2, 6))
    ):
        tag = tag and tag.lower()
        if closing and open_tag_counts[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag, in_results, open_items, text_buffers = stack.pop()
                open_tag_counts[closed_tag] -= 1
        elif tag and not closing and tag not in _VOID_TAGS:
            stack.append((tag, in_results, open_items, text_buffers))
            open_tag_counts[tag] += 1
            if tag == "li" and in_results:
                items.append({})
                open_items += (items[-1],)
            elif tag == "a" and open_items:
                text_buffers += _start_field_capture(
                    open_items, _parse_classes(attributes), field_classes
                )
            in_results = tag == "ul" and layout.results in _parse_classes(attributes)
            if attributes.endswith("/") and not _TRAILING_UNQUOTED_VALUE_PATTERN.search(
                attributes
            ):
                _, in_results, open_items, text_buffers = stack.pop()
                open_tag_counts[tag] -= 1
        for buffer in text_buffers:
            buffer.append(html.unescape(text_after))
    return [
        {field: "".join(buffer) for field, buffer in item.items()} for item in items
    ]


def _start_field_capture(
    items: tuple[dict, ...], classes: list[str], field_classes: list[tuple[str, str]]
) -> tuple:
    """Create and return a text buffer for each unset item field that matches one of the link's classes."""
    new_buffers = ()
    for field, css_class in field_classes:
        if css_class in classes:
            new_buffers += tuple(
                item.setdefault(field, []) for item in items if field not in item
            )
    return new_buffers


def _parse_classes(attributes: str) -> list[str]:
    match = _CLASS_PATTERN.match(attributes)
    return html.unescape(match[1].strip("\"'")).split() if match else []

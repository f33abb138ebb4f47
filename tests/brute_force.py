"""Brute-force reference implementations of page processing, using the standard library's HTML parser."""

from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq

_LINK_CLASSES = ("info", "news_tit", "api_txt_lines")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {key: value or "" for key, value in reversed(attrs)}
        )
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "#text").text = data


def _find_by_class(root: Element, tag: str, class_name: str) -> Iterator[Element]:
    return (
        element
        for element in root.iter(tag)
        if class_name in element.get("class", "").split()
    )


def parse_page_items(html: str | None) -> list[tuple]:
    """The ``(news, title, summary)`` of each item of a page."""
    builder = _TreeBuilder()
    # The HTML standard treats these two forms as empty comments, but some versions of this parser don't.
    builder.feed((html or "").replace("<!-->", "<!---->").replace("<!--->", "<!---->"))
    builder.close()
    root = builder.open[0]
    children = {
        child
        for result_list in _find_by_class(root, "ul", "list_news")
        for child in result_list
    }
    return [
        tuple(
            next(("".join(a.itertext()) for a in _find_by_class(li, "a", name)), None)
            for name in _LINK_CLASSES
        )
        for li in root.iter("li")
        if li in children
    ]


def read_pages(folder: str) -> list[dict]:
    """Read and deduplicate stored pages, adding parsed ``items``, ``time`` and the search's ``end`` offset."""
    pages = list(
        {
            row["page_id"]: row
            for row in pq.read_table(f"{folder}/search_pages.parquet").to_pylist()
        }.values()
    )
    for page in pages:
        page.update(
            items=parse_page_items(page["html"]), time=page["ds"][:7].replace(".", "")
        )
    for search_pages in group_by_search(pages).values():
        end_offset = min(
            (page["start"] for page in search_pages if len(page["items"]) == 1),
            default=None,
        )
        for page in search_pages:
            page.update(
                end=end_offset, counts=end_offset is None or page["start"] < end_offset
            )
    return pages


def group_by_search(pages: list[dict]) -> dict[tuple, list[dict]]:
    pages_by_search = defaultdict(list)
    for page in pages:
        pages_by_search[page["run_id"], page["corp"], page["ds"]].append(page)
    return pages_by_search


def build_item_rows(pages: list[dict]) -> list[tuple]:
    """``(page_id, item_no, corp, time, news, title, summary)`` in the order in which a crawl meets them."""
    return [
        (page["page_id"], item_no, page["corp"], page["time"], *item)
        for page in sorted(
            pages, key=lambda page: (page["ds"], page["start"], page["page_id"])
        )
        for item_no, item in enumerate(page["items"], 1)
    ]


def get_expected_articles(
    pages: list[dict], start_month: str, end_month: str
) -> list[tuple]:
    """Return the first complete item per company and summary in the month range, before each search's end page."""
    articles_by_key = {}
    for row in build_item_rows(
        [
            page
            for page in pages
            if page["counts"] and start_month <= page["time"] <= end_month
        ]
    ):
        if None not in row:
            articles_by_key.setdefault((row[2], row[6]), row)
    return list(articles_by_key.values())

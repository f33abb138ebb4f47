"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and the score is propagated to its nearest ancestors.
A container's score is discounted by its link density. The top-scoring container is selected, along with
any siblings that appear to belong to the same article.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from pillarwatch.llm.batches import rebatch_by_bytes
from pillarwatch.llm.corpus import deduplicate_by_id
from pillarwatch.llm.page_furniture import (
    BOILERPLATE_NAMES,
    has_content_marker,
    find_boilerplate,
)
from pillarwatch.llm.page_outline import (
    HEADING_TAGS,
    LONG_PARAGRAPH,
    PARAGRAPH_TAGS,
    SHORTEST_PARAGRAPH,
    TextBlock,
    Element,
    PageOutline,
    subtree_totals,
)

_COMMAS = ",،、，"
# Fraction of a paragraph's score propagated to its parent, grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
# Low and high link density thresholds.
_HARDLY, _MOSTLY = 0.25, 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Map ``(page_id, url, html)`` rows to ``(page_id, url, text)`` using :func:`extract_page_text`.

    Null HTML is treated as an empty page, and a null URL stays null. Pages are not shuffled.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array(
            [extract_page_text(html or "") for html in batch["html"].to_pylist()],
            pa.string(),
        )
        return batch.select(["page_id", "url"]).append_column("text", texts)

    return deduplicate_by_id(pages, "page_id", "html", "url").mapInArrow(
        lambda batches: map(extract_batch, rebatch_by_bytes(batches, "html")),
        "page_id bigint, url string, text string",
    )


def extract_page_text(html: str) -> str:
    """Return a page's article text, or an empty string if it has none.

    Menus, notices, ads, forms, comments and markup are removed. Character references are decoded, whitespace
    is collapsed to single spaces, and blocks are joined in document order. Malformed HTML is parsed on a
    best-effort basis, with no limit on length or nesting depth.
    """
    page = _ScoredPage(PageOutline(html, BOILERPLATE_NAMES))
    selected = page.article()
    for elem in page.boxes:
        if elem.parent in selected and (
            elem.tag in PARAGRAPH_TAGS or page.link_density(elem) <= _MOSTLY
        ):
            selected.add(elem)
    return " ".join(block.text for block in page.blocks if block.box in selected)


class _ScoredPage:
    """A page's non-boilerplate elements and blocks, with text length, link length and score per element."""

    def __init__(self, outline: PageOutline):
        boilerplate = find_boilerplate(outline)
        self.boxes = [elem for elem in outline.boxes if elem not in boilerplate]
        self.blocks = [
            block for block in outline.blocks if block.box not in boilerplate
        ]
        self.block_counts = subtree_totals(
            self.boxes, [(b.box, 1) for b in self.blocks]
        )
        self.characters = subtree_totals(
            self.boxes, [(b.box, len(b.text)) for b in self.blocks]
        )
        self.linked = subtree_totals(
            self.boxes, [(b.box, len(b.text) * b.link_share) for b in self.blocks]
        )
        self.points: Counter[Element] = Counter()
        for block in filter(lambda block: block.link_share <= _MOSTLY, self.blocks):
            score = _score_block(block)
            ancestor = (
                block.box.parent if block.box.tag in PARAGRAPH_TAGS else block.box
            )
            for weight in _ANCESTOR_WEIGHTS:
                if ancestor:
                    self.points[ancestor] += score * weight
                    ancestor = ancestor.parent

    def link_density(self, elem: Element) -> float:
        return self.linked[elem] / (self.characters[elem] or 1)

    def score(self, elem: Element, bonus: float = 0) -> float:
        return (self.points[elem] + bonus * has_content_marker(elem)) * (
            1 - self.link_density(elem)
        )

    def article(self) -> set[Element]:
        """Return the top-scoring container, or its enclosing ``article`` element if any, plus related siblings."""
        if not self.points:
            return set()
        best = article = max(
            self.points, key=lambda elem: self.score(elem, _CONTENT_BONUS)
        )
        while article and article.tag != "article":
            article = article.parent
        min_score = max(self.score(best) * _SIBLING_SHARE, _SIBLING_POINTS)
        if article:
            candidates = (
                elem
                for elem in self.boxes
                if elem.parent is article.parent and elem.tag == article.tag
            )
            return {
                article,
                *(elem for elem in candidates if self.score(elem) >= min_score),
            }
        wrapper = best
        while (
            wrapper.parent and self.characters[wrapper.parent] == self.characters[best]
        ):
            wrapper = wrapper.parent
        siblings = [elem for elem in self.boxes if elem.parent is wrapper.parent]
        indices = [
            i
            for i, elem in enumerate(siblings)
            if elem is wrapper or self._continues(elem, wrapper, min_score)
        ]
        headings = (
            elem for elem in siblings[: indices[-1]] if elem.tag in HEADING_TAGS
        )
        intervening = (
            elem
            for elem in siblings[indices[0] : indices[-1]]
            if self.link_density(elem) < _HARDLY
        )
        return {best, *(siblings[i] for i in indices), *headings, *intervening}

    def _continues(self, elem: Element, best: Element, min_score: float) -> bool:
        if self.score(elem) >= min_score:
            return True
        same_markup = (elem.tag, elem.names) == (best.tag, best.names)
        is_matching_section = same_markup and bool(elem.names or elem.tag == "section")
        # Some pages wrap each paragraph in its own container.
        single_block = self.block_counts[elem] == self.block_counts[best] == 1
        is_wrapped = (
            same_markup
            and single_block
            and self.characters[elem] >= _SIBLING_SHARE * self.characters[best]
        )
        is_prose = (elem.tag in PARAGRAPH_TAGS or is_wrapped) and self.characters[
            elem
        ] >= LONG_PARAGRAPH
        return (is_matching_section or is_prose) and self.link_density(elem) < _HARDLY


def _score_block(block: TextBlock) -> float:
    """Score a block by length and comma count.

    Very short blocks get only a small length score, so they can still be selected on a page with nothing longer.
    """
    length_score = min(len(block.text) / 100, 3)
    if len(block.text) < SHORTEST_PARAGRAPH:
        return length_score
    return 1 + length_score + sum(map(block.text.count, _COMMAS))

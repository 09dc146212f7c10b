"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count. The score propagates to its ancestor containers, with
a lower weight at each level. A container's score is then discounted by its link density. The output is
the top-scoring container plus any siblings that continue its content.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from wardlake.llm.batches import apply_text_udf
from wardlake.llm.columns import with_struct_fields
from wardlake.llm.html_clutter import find_boilerplate
from wardlake.llm.html_hints import HEADINGS, TABLE_TAGS, TEXT_TAGS, Hint
from wardlake.llm.html_tree import Block, Element, BlockPrefixSums, parse_page

# Weight of a paragraph's score in each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 9)
_HINT_FACTORS = {Hint.CONTENT: 1.5, Hint.MAIN: 1.5, Hint.ARTICLE: 3.0}
# Boost containers with a title. Penalize a lone text block in a layout element, as it is often a notice.
_TITLE_FACTOR, _LONE_TEXT_FACTOR = 2.0, 0.4
_CHARS_PER_POINT = 100
_PARAGRAPH_CHARS = 25
# A sibling needs this fraction of the top score and, unless its tag and classes match, this minimum score.
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 8
# Link density thresholds: above the first a sibling is not prose, and above the second a container is a link list.
_PROSE_LINKS, _MENU_LINKS = 0.33, 0.7


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's article text as ``text_column``, in a single scan with no shuffle.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and user
    comments. Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines in document order. ``<br>`` also ends a block.

    Null or empty HTML and pages with no article produce an empty string. Malformed HTML is parsed on a
    best-effort basis, with no limit on length or depth. Ties go to the first container. All rows are
    preserved, including duplicates, and an existing ``text_column`` is overwritten.
    """
    return with_struct_fields(
        pages,
        struct(apply_text_udf(main_text, html_column, "string").alias(text_column)),
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page. See :func:`extract_main_text` for details."""
    page = _Page(*parse_page(html.removeprefix("\N{BYTE ORDER MARK}")))
    scores = page.scores()
    best = max(page.elements, key=scores.__getitem__)
    if not scores[best]:
        return ""
    return "\n".join(
        block.text for block in page.blocks_around(page.whole_of(best), scores)
    )


class _Page:
    """A parsed page whose boilerplate blocks are excluded from scoring and output."""

    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self.elements, self.blocks = elements, blocks
        self._clutter = find_boilerplate(elements, blocks)
        self._titles = BlockPrefixSums(
            block.owner.tag == "h1" and block.owner not in self._clutter
            for block in blocks
        )
        self._chars = BlockPrefixSums(
            len(block.text) * (block.owner not in self._clutter) for block in blocks
        )
        self._link_chars = BlockPrefixSums(
            block.link_chars * (block.owner not in self._clutter) for block in blocks
        )

    def link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(1, self._chars[element])

    def scores(self) -> dict[Element, float]:
        nearest_container: dict[Element | None, Element | None] = {None: None}
        for element in self.elements:
            nearest_container[element] = (
                element if _is_container(element) else nearest_container[element.parent]
            )

        raw_scores: dict[Element, float] = defaultdict(float)
        for block in self.blocks:
            if block.owner not in self._clutter:
                container = nearest_container[block.owner]
                block_score = _score_block(block)
                for weight in _ANCESTOR_WEIGHTS:
                    if container:
                        raw_scores[container] += block_score * weight
                        container = nearest_container[container.parent]
        for title_container in {
            nearest_container[e]
            for e in self.elements
            if e.tag == "h1" and self._titles[e]
        }:
            raw_scores[title_container] *= (
                _TITLE_FACTOR if title_container.parent else 1
            )
        return {
            element: raw_scores[element]
            * _HINT_FACTORS.get(element.hint, 1)
            * (1 - self.link_density(element))
            for element in self.elements
        }

    def whole_of(self, best: Element) -> Element:
        """Return the article element enclosing ``best``, or else its outermost wrapper with no other content."""
        ancestor = best
        while ancestor and ancestor.hint is not Hint.ARTICLE:
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while (
            best.parent and best.hint is not Hint.MAIN and self._fills_its_parent(best)
        ):
            best = best.parent
        return best

    def blocks_around(
        self, best: Element, scores: dict[Element, float]
    ) -> Iterator[Block]:
        """Return the blocks of ``best`` and the siblings that continue it, excluding boilerplate and link lists."""
        siblings = best.parent.children if best.parent else [best]
        roots = {
            sibling
            for sibling in siblings
            if sibling is best or self._continues(sibling, best, scores)
        }
        included: set[Element] = set()
        for element in self.elements:
            if (
                element in roots or element.parent in included
            ) and not self._is_link_list(element):
                included.add(element)
        return (
            block
            for block in self.blocks
            if block.owner in included and block.owner not in self._clutter
        )

    def _fills_its_parent(self, element: Element) -> bool:
        """Return whether the parent has no other text, or is a section that adds only a subheading."""
        parent = element.parent
        first_child = element.parent.children[0]
        is_subheading = (
            parent.tag == "section"
            and first_child.tag in HEADINGS
            and not self._titles[parent]
        )
        return (
            self._chars[parent]
            <= self._chars[element] + is_subheading * self._chars[first_child]
        )

    def _continues(
        self, sibling: Element, best: Element, scores: dict[Element, float]
    ) -> bool:
        precedes_title = (
            self._titles[best]
            and not self._titles[sibling]
            and sibling.first < best.first
        )
        if precedes_title or self.link_density(sibling) > _PROSE_LINKS:
            return False
        has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        meets_threshold = scores[sibling] >= max(
            _SIBLING_SHARE * scores[best], 0 if has_same_markup else _SIBLING_POINTS
        )
        if (sibling.tag == "h1" or sibling.hint is Hint.HEADER) and self._titles[
            sibling
        ]:
            return not self._titles[best]
        if best.hint in (Hint.ARTICLE, Hint.MAIN):
            return has_same_markup and meets_threshold
        is_text = sibling.tag in TEXT_TAGS or sibling.tag == "table"
        return (
            is_text
            or meets_threshold
            or (has_same_markup and bool(best.classes or best.tag == "section"))
        )

    def _is_link_list(self, element: Element) -> bool:
        is_candidate = (
            element.tag in ("ul", "ol", "dl", "table")
            or element.tag not in TEXT_TAGS | TABLE_TAGS
        )
        return is_candidate and self.link_density(element) > _MENU_LINKS


def _is_container(element: Element) -> bool:
    """Return whether the element is a container. A lone text block is a paragraph unless it has a content hint."""
    has_parts = bool(element.children) or element.end - element.first > 1
    return element.tag not in TEXT_TAGS and (
        has_parts or element.hint in _HINT_FACTORS or not element.parent
    )


def _score_block(block: Block) -> float:
    """Score a text block. Short fragments and links score near zero, so they matter only if there is no other text."""
    prose_chars = len(block.text) - block.link_chars
    comma_count = sum(map(block.text.count, ",，、،"))
    score = (1 + comma_count + prose_chars / _CHARS_PER_POINT) * min(
        1, prose_chars / _PARAGRAPH_CHARS
    ) ** 2
    return (
        score
        if block.owner.tag in TEXT_TAGS or _is_container(block.owner)
        else score * _LONE_TEXT_FACTOR
    )

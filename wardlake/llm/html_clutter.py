"""Detect boilerplate such as menus, notices and comments, which is excluded from scoring regardless of length."""

from __future__ import annotations

import re
from collections.abc import Container

from wardlake.llm.html_hints import HEADINGS, SUSPECT_HINTS, TABLE_TAGS, Hint
from wardlake.llm.html_tree import Block, Element, BlockPrefixSums

# Headings that introduce a comments or related-links section.
_BOILERPLATE_HEADING = re.compile(
    r"(?i)(\d+ |reader )?(comments|replies|responses)( \(\d+\))?|leave a (comment|reply)"
    r"|related (articles|posts|stories)"
)
_ADVERT_LABEL = re.compile(r"(?i)advertisements?|sponsored( content| links)?")
_DATE_PATTERN = re.compile(
    r"\d{1,4}[-./]\d\d?[-./]\d{2,4}|\d\d?,? (\w+ )?\d{4}\b|\d \w+ ago\b"
)
_BYLINE_CHARS = 60
_ARTICLE_CHARS = 100
_WRAPPER_CHARS = 200


def find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find boilerplate elements by markup or structure, including descendants but excluding article wrappers."""
    prose_chars = BlockPrefixSums(
        (len(block.text) - block.link_chars) * (block.owner.tag not in HEADINGS)
        for block in blocks
    )
    title_counts = BlockPrefixSums(block.owner.tag == "h1" for block in blocks)
    article_elements = _with_descendants(
        elements, {element for element in elements if element.tag == "article"}
    )
    main_ancestors: set[Element | None] = set()
    for element in reversed(elements):
        if element.hint is Hint.MAIN or element in main_ancestors:
            main_ancestors.add(element.parent)

    def is_candidate(element: Element) -> bool:
        if element.hint in SUSPECT_HINTS or _has_boilerplate_heading(element, blocks):
            return True
        if (
            prose_chars[element] < _WRAPPER_CHARS
            and not title_counts[element]
            and _has_advert_label(element, blocks)
        ):
            return True
        # Treat nested articles as comments. Threads count as comments too, unless they are the page's only content.
        if element.parent in article_elements:
            return element.tag == "article"
        return (
            not title_counts[element]
            and prose_chars.before(element) >= _ARTICLE_CHARS
            and _is_comment_thread(element, blocks)
        )

    def is_page_wrapper(element: Element) -> bool:
        """Return whether the element wraps most of the page, as a page-wide form or an unclosed menu can."""
        has_most_text = prose_chars[element] >= max(
            _WRAPPER_CHARS, prose_chars[elements[0]] / 2
        )
        return has_most_text and (
            element.tag == "form"
            or element.hint is Hint.DOUBTFUL
            or title_counts[element] > 0
        )

    candidates = {
        element for element in elements[1:] if is_candidate(element)
    } - main_ancestors
    wrappers = set(filter(is_page_wrapper, candidates))
    if wrappers and not _has_article_outside(
        _with_descendants(elements, candidates), elements, blocks
    ):
        candidates -= wrappers
    # Unlike the site header, an article header contains the title, so keep its headings.
    content_elements = _with_descendants(
        elements,
        {e for e in elements if e.hint in (Hint.CONTENT, Hint.MAIN, Hint.ARTICLE)},
    )
    article_headers = {
        element
        for element in candidates
        if element.hint is Hint.HEADER and element.parent in content_elements
    }
    header_boilerplate = {
        element
        for element in _with_descendants(elements, article_headers)
        if element.tag not in HEADINGS
    }
    return (
        _with_descendants(elements, candidates - article_headers) | header_boilerplate
    )


def _has_article_outside(
    boilerplate: set[Element], elements: list[Element], blocks: list[Block]
) -> bool:
    """Return whether non-boilerplate text has at least two of: a title, article markup and sufficient length."""
    tags = [None if block.owner in boilerplate else block.owner.tag for block in blocks]
    title_counts = BlockPrefixSums(tag == "h1" for tag in tags)
    prose_chars = BlockPrefixSums(
        (len(block.text) - block.link_chars) * (tag is not None and tag not in HEADINGS)
        for tag, block in zip(tags, blocks, strict=True)
    )
    return any(
        (title_counts[element] > 0)
        + (element.hint is Hint.ARTICLE)
        + (prose_chars[element] >= _WRAPPER_CHARS)
        >= 2
        for element in elements
        if prose_chars[element]
    )


def _has_boilerplate_heading(element: Element, blocks: list[Block]) -> bool:
    first_block = blocks[element.first] if element.first < element.end else None
    is_own_heading = (
        first_block
        and first_block.owner.parent is element
        and first_block.owner.tag in HEADINGS - {"h1"}
    )
    return bool(is_own_heading and _BOILERPLATE_HEADING.fullmatch(first_block.text))


def _has_advert_label(element: Element, blocks: list[Block]) -> bool:
    """Return whether the element is a plain ``<div>`` that starts with an advertisement label."""
    if (
        element.tag != "div"
        or element.hint is not Hint.NONE
        or element.first == element.end
    ):
        return False
    first_block = blocks[element.first]
    is_own_line = first_block.owner.tag == "div" and element in (
        first_block.owner,
        first_block.owner.parent,
    )
    return is_own_line and bool(_ADVERT_LABEL.fullmatch(first_block.text))


def _is_comment_thread(element: Element, blocks: list[Block]) -> bool:
    """Return whether the children are posts with the same tag and classes that all start or all end with a byline."""
    posts = [
        child
        for child in element.children
        if child.tag not in HEADINGS and child.hint is not Hint.CLUTTER
    ]
    if (
        len(posts) < 2
        or posts[0].tag in TABLE_TAGS
        or len({(post.tag, post.classes) for post in posts}) > 1
    ):
        return False

    def is_byline(block: Block) -> bool:
        is_short = len(block.text) <= _BYLINE_CHARS and block.owner.tag not in HEADINGS
        return is_short and bool(block.link_chars or _DATE_PATTERN.search(block.text))

    if any(post.end - post.first < 2 for post in posts):
        return False
    return all(is_byline(blocks[post.first]) for post in posts) or all(
        is_byline(blocks[p.end - 1]) for p in posts
    )


def _with_descendants(
    elements: list[Element], roots: Container[Element]
) -> set[Element]:
    """Return the elements in ``roots`` and all their descendants."""
    result = set()
    for element in elements:
        if element.parent in result or element in roots:
            result.add(element)
    return result

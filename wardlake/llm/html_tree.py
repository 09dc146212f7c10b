"""Parse an HTML page into elements and text blocks, inferring omitted optional end tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

from wardlake.llm.html_hints import (
    BLOCK_TAGS,
    HEADINGS,
    SUSPECT_HINTS,
    NON_CONTENT_TAGS,
    VOID_TAGS,
    Hint,
    classify_element,
)

# Start tag -> (tags to close, scope tags). Closes the outermost open match inside the innermost scope element.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "a": ({"a"}, set()),
}
# Rewrites for markup that browsers accept but Python's parser fails on or treats as unterminated.
_MARKUP_REPLACEMENTS = {
    re.compile(r"<!\["): "<!-[",
    re.compile(r"<!---?>"): "<!---->",
    re.compile(r"--!>"): "-->",
    re.compile(r"</(?i:(script|style|textarea|title))[\s/][^<>]*>"): r"</\1>",
    # Truncating is safe because eight digits already exceed the maximum code point.
    re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*"): r"&#\1",
}


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    hint: Hint
    parent: Element | None
    first: int
    end: int = 0
    children: list[Element] = field(default_factory=list)


@dataclass
class Block:
    """Contiguous text directly inside ``owner``, uninterrupted by block-level tags."""

    text: str
    link_chars: int
    owner: Element


class BlockPrefixSums:
    """Prefix sums of per-block values, giving the total for any element in constant time."""

    def __init__(self, values: Iterable[int]) -> None:
        self._before = list(accumulate(values, initial=0))

    def __getitem__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]

    def before(self, element: Element) -> int:
        """Return the sum over all blocks that precede the element."""
        return self._before[element.first]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements (root first) and the visible text blocks, both in document order."""
    for pattern, replacement in _MARKUP_REPLACEMENTS.items():
        html = pattern.sub(replacement, html)
    parser = _TreeBuilder()
    parser.feed(html)
    parser.finish()
    return parser.elements, parser.blocks


class _TreeBuilder(HTMLParser):
    """Builds the tree iteratively in constant time per tag, so deep nesting and unmatched tags are safe."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self) -> None:
        super().__init__()
        root = Element("", "", Hint.NONE, None, 0)
        self.elements, self.blocks = [root], []
        # Stack of open tags: (tag name, block-level element that owns its text, whether that text is visible).
        self._open: list[tuple[str, Element, bool]] = [("", root, True)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            while (depth := self._innermost(tags_to_close)) > self._innermost(
                scope_tags
            ):
                self._close_from(depth)
        if tag in BLOCK_TAGS:
            depth = self._innermost(
                ["p", *HEADINGS] if tag == "p" or tag in HEADINGS else ["p"]
            )
            if depth and depth > self._innermost(NON_CONTENT_TAGS):
                self._close_from(depth)
        _, owner, is_visible = self._open[-1]
        if is_visible and (tag in BLOCK_TAGS or tag == "br"):
            self._end_block()
        attributes = {name: value or "" for name, value in attrs}
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag == "a" and "href" not in attributes)
        ):
            return

        hint = classify_element(
            tag, attributes, in_code=bool(self._innermost(["pre", "code"]))
        )
        is_visible = (
            is_visible and tag not in NON_CONTENT_TAGS and hint is not Hint.HIDDEN
        )
        if tag not in BLOCK_TAGS:
            is_visible = is_visible and hint not in SUSPECT_HINTS
        elif is_visible:
            element = Element(
                tag, attributes.get("class", ""), hint, owner, len(self.blocks)
            )
            self.elements.append(element)
            owner.children.append(element)
            owner = element
        self._depths[tag].append(len(self._open))
        self._open.append((tag, owner, is_visible))

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and self._open[-1][2]:
            self._end_block()
        if tag == "head" and len(self.elements) == 1:
            self._close_from(1)
        self._close_from(self._innermost(HEADINGS if tag in HEADINGS else [tag]))

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._text.append(data)
            if self._depths["a"]:
                self._link_chars += len(" ".join(data.split()))

    def finish(self) -> None:
        # Flush the remaining buffer as text, unless the page was truncated inside a tag or comment.
        if not self.rawdata.startswith("<") or len(self.rawdata) == 1:
            self.close()
        self._close_from(1)
        self._end_block()
        self.elements[0].end = len(self.blocks)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag, owner, is_visible = self._open[-1]
            if is_visible and tag in BLOCK_TAGS:
                self._end_block()
                owner.end = len(self.blocks)
            self._open.pop()
            self._depths[tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._open[-1][1])
            )
        self._text, self._link_chars = [], 0

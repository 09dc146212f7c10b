"""Classify HTML elements as content or boilerplate based on their tags and attributes."""

from __future__ import annotations

import re
from collections.abc import Mapping
from enum import Enum, auto


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
# Text elements, as opposed to layout containers.
TEXT_TAGS = HEADINGS | _word_set(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul"
)
TABLE_TAGS = _word_set("table tbody td tfoot th thead tr")
BLOCK_TAGS = (
    TEXT_TAGS
    | TABLE_TAGS
    | _word_set(
        "address article aside center details dialog div fieldset footer form header hr legend main menu nav "
        "search section summary"
    )
)
VOID_TAGS = _word_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
# Elements whose content is not rendered as body text.
NON_CONTENT_TAGS = _word_set(
    "audio button canvas datalist iframe label noframes noscript object script select style svg template "
    "textarea title video"
)

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = _word_set(
    "aside dialog fieldset footer form header menu nav search"
)
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search toolbar"
)
_BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice notices overlay pager pagination paywall popup promo recommended related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_CONTENT_WORDS = _word_set("article body content entry main post story text")
_LAYOUT_WORDS = _CONTENT_WORDS | _word_set("layout page")
# Modifier classes such as "has-sidebar", "tag-social" and "ad-free" do not identify the element's purpose.
_MODIFIER_WORDS = _word_set(
    "allowed category closed disabled enabled free has no offset open tag with without"
)
# Vocabulary for splitting compound names such as "mainnav" and "usercomments".
_COMPOUND_PARTS = (
    _BOILERPLATE_WORDS
    | _LAYOUT_WORDS
    | _word_set(
        "area bar block bottom box container left links list posts reader right section site slot sub top user wrap wrapper"
    )
)
_MAX_COMPOUND_PART_LENGTH = max(map(len, _COMPOUND_PARTS))
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


class Hint(Enum):
    """An element's likely role in the page.

    ``ARTICLE`` and ``MAIN`` come from semantic markup, while ``CONTENT`` is only inferred from a name.
    ``DOUBTFUL`` marks ambiguous names, such as "layout sidebar-right", that could indicate either
    boilerplate or a wrapper around the article.
    """

    HIDDEN = auto()
    CLUTTER = auto()
    DOUBTFUL = auto()
    HEADER = auto()
    NONE = auto()
    CONTENT = auto()
    MAIN = auto()
    ARTICLE = auto()


SUSPECT_HINTS = (Hint.CLUTTER, Hint.DOUBTFUL, Hint.HEADER)


def classify_element(tag: str, attributes: Mapping[str, str], in_code: bool) -> Hint:
    """Classify an element by its tag and attributes.

    Class names and ids are ignored inside code, where they are used for syntax highlighting, and on
    headings, where they repeat the heading text.
    """
    role = attributes.get("role", "").lower()
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return Hint.HIDDEN
    if _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return Hint.HIDDEN
    if tag == "main" or role == "main":
        return Hint.MAIN

    names = (
        ""
        if in_code or tag in HEADINGS or tag in ("tr", "th")
        else _get_element_names(tag, attributes)
    )
    tokenized_names = list(
        filter(_MODIFIER_WORDS.isdisjoint, map(_tokenize_name, names.split()))
    )
    words = set().union(*tokenized_names)
    semantic_markers = ({tag} & _BOILERPLATE_TAGS) | ({role} & _BOILERPLATE_ROLES)
    if markers := semantic_markers | (words & _BOILERPLATE_WORDS):
        if markers == {"header"}:
            return Hint.HEADER
        return (
            Hint.DOUBTFUL
            if not semantic_markers and any(map(_is_layout_name, tokenized_names))
            else Hint.CLUTTER
        )
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return Hint.ARTICLE
    return Hint.CONTENT if words & _CONTENT_WORDS else Hint.NONE


def _tokenize_name(name: str) -> list[str]:
    return [
        part
        for word in map(str.lower, _WORD_PATTERN.findall(name))
        for part in _split_compound(word)
    ]


def _split_compound(word: str) -> tuple[str, ...]:
    """Split a compound into two known words, or return the word unsplit if there is no match."""
    for i in range(2, min(len(word), _MAX_COMPOUND_PART_LENGTH + 1)):
        if word[:i] in _COMPOUND_PARTS and word[i:] in _COMPOUND_PARTS:
            return word[:i], word[i:]
    return (word,)


def _is_layout_name(words: list[str]) -> bool:
    """True of "content-sidebar-wrap", but neither of "post-comments" nor of "sidebar-content"."""
    return (
        bool(words)
        and words[0] in _LAYOUT_WORDS
        and words[-1] not in _BOILERPLATE_WORDS
    )


def _get_element_names(tag: str, attributes: Mapping[str, str]) -> str:
    custom_tag = tag if "-" in tag else ""
    return f"{attributes.get('class', '')} {attributes.get('id', '')} {custom_tag}"

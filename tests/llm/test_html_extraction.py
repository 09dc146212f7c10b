"""Test that the full article is extracted without boilerplate in any layout. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from wardlake.llm.html_extraction import extract_main_text, main_text
from wardlake.llm.queries import page_texts
from wardlake.operators.frames import create_small_dataframe
from wardlake.sources.inputs import load

LINES = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 45),
    "Part two",
    generate_text(3, 12),
]
TITLE = f"<h1>{LINES[0]}</h1>"
FIRST = "".join(f"<p>{line}</p>" for line in LINES[1:4])
SECOND_SECTION = f"<h2>{LINES[4]}</h2><p>{LINES[5]}</p>"
ARTICLE = TITLE + FIRST + SECOND_SECTION
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 8, "bb")}</a>' for n in range(9))
    + "</ul>"
)
NOISE = f"<p>{generate_text(4, 14, 'bb')}</p>"
COMMENTS = "".join(
    f"<article><p>{generate_text(n, 150, 'bb')}</p></article>" for n in range(8)
)
POSTS = "".join(
    f"<div><a href='/{n}'>someone</a><p>{generate_text(n, 90, 'bb')}</p></div>"
    for n in range(8)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<aside>{NOISE * 9}</aside></main><footer>{NOISE}</footer>",
    "named": f'<div id="cookieBanner">{NOISE}</div><div class="page has-sidebar"><div class="post tag-social">'
    f'{ARTICLE}</div><div class="sidebar">{NOISE * 9}</div></div><div class="site_footer">{NOISE}</div>',
    "names_run_together": f'<div id="cookiebanner">{NOISE * 9}</div><div>{ARTICLE}</div>'
    f'<div class="usercomments">{NOISE * 40}</div><div id="sitefooter">{NOISE * 9}</div>',
    "labelled_advert": f"<article>{TITLE}{FIRST}<div>Advertisement</div>{SECOND_SECTION}"
    f"<div><div>Sponsored</div>{NOISE}</div></article>",
    "unnamed": f"<div>{LINKS}</div><div><div><div>{ARTICLE}</div></div><div>{LINKS}{NOISE}</div></div><div>© Us</div>",
    "long_comments": f'<div>{ARTICLE}</div><section id="comments">{COMMENTS}</section>',
    "comments_by_heading": f"<div>{ARTICLE}</div><div><h3>8 Comments</h3>{COMMENTS}</div>",
    "clutter_inside": f'<article>{TITLE}<div class="share">{NOISE}</div>{FIRST}<div class="ad-slot">{NOISE}</div>'
    f'<p hidden>x</p>{SECOND_SECTION}{LINKS}<form>{NOISE}<input></form><div class="comments">{COMMENTS}</div></article>',
    "own_header": f"<article><header>{TITLE}<p>By someone</p></header><div>{FIRST}{SECOND_SECTION}</div></article>{NOISE}",
    "named_header": f'<div class="post"><div class="entry-header">{TITLE}</div><div>{FIRST}{SECOND_SECTION}</div></div>',
    "title_before": f"<main>{TITLE}<article>{FIRST}{SECOND_SECTION}</article>{NOISE}</main>",
    "site_title": f"<h1>Site</h1><div>{LINKS}</div><div>{ARTICLE}</div><div>{NOISE}</div>",
    "nested_comments": f'<article class="comments-enabled">{ARTICLE}<section>{COMMENTS}</section></article>',
    "unnamed_comments": f"<div><div>{ARTICLE}</div><div>{POSTS}</div></div>",
    "sections": f"<article>{TITLE}<section>{FIRST}</section><section>{SECOND_SECTION}</section></article>",
    "siblings": f'<div>{TITLE}<div class="x">{FIRST}</div><div class="ad">{NOISE}</div>'
    f'<div class="x">{SECOND_SECTION}</div></div>',
    "boxed_sections": f"<div>{TITLE}<section><div>{FIRST}</div></section><section>{SECOND_SECTION}</section></div>",
    "long_site_header": f"<header><h1>Site</h1>{NOISE * 20}</header><div>{ARTICLE}</div>",
    "titled_comments": f'<div>{ARTICLE}</div><section class="comments"><h1>Comments</h1>{NOISE * 40}</section>',
    "long_form": f"<div>{ARTICLE}</div><form>{NOISE * 40}<input></form>",
    "site_title_and_one_form": f"<h1>Site</h1>{NOISE}<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>© Us</table>",
    "one_form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "open_menu": f"<nav>{LINKS}<div>{ARTICLE}</div>",
    "bare": f"{ARTICLE}<div>{LINKS}</div>",
    "line_breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(LINES)}</div><div>© Us</div>",
    "div_paragraphs": f"<div>{LINKS}</div><div>{''.join(f'<div>{line}</div>' for line in LINES)}</div>",
    "open_tags": f"<ARTICLE><h1>{LINES[0]}"
    + "".join(f"<P><b>{line}" for line in LINES[1:])
    + "</ARTICLE><footer>x",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x="<p>, , ,</p>"</script></head>'
    assert (
        main_text(f"{head}<body><!-- <p>old</p> -->{LAYOUTS[layout]}").split("\n")
        == LINES
    )


@pytest.mark.parametrize(
    "names",
    [
        "layout sidebar-right",
        "content-sidebar-wrap",
        "post comments-open",
        "post-body social",
        "commentary",
    ],
)
def test_keeps_untitled_article_when_wrapper_class_resembles_boilerplate(names):
    page = f'<div class="{names}"><div>{FIRST}{SECOND_SECTION}</div><div class="sidebar">{NOISE}</div></div>'
    assert main_text(page).split("\n") == LINES[1:]


def test_treats_ambiguous_class_next_to_article_as_boilerplate():
    assert (
        main_text(
            f'<div>{ARTICLE}</div><div class="text widget">{NOISE * 40}</div>'
        ).split("\n")
        == LINES
    )


def test_keeps_article_that_starts_with_ad_label():
    assert (
        main_text(f"<div><div>Advertisement</div>{FIRST}{SECOND_SECTION}</div>").split(
            "\n"
        )
        == LINES[1:]
    )
    assert (
        main_text(f"<div><div>Advertisement</div>{TITLE}<p>Short.</p></div>")
        == f"{LINES[0]}\nShort."
    )


def test_prefers_short_article_over_unmarked_notices():
    notices = [f"<div>{generate_text(seed, 14, 'bb')}</div>" for seed in range(3)]
    page = f"{notices[0]}<div>{NOISE}</div><div>{TITLE}<p>{generate_text(1, 25)}</p></div>{notices[1]}{notices[2]}"
    assert main_text(page) == f"{LINES[0]}\n{generate_text(1, 25)}"


def test_prefers_short_article_element_over_long_form():
    assert (
        main_text(f"<article>{TITLE}<p>Short.</p></article><form>{NOISE * 40}</form>")
        == f"{LINES[0]}\nShort."
    )


def test_keeps_sections_before_longest_section():
    lines = [
        "One",
        generate_text(1, 20),
        generate_text(2, 20),
        "Two",
        generate_text(3, 300),
        generate_text(4, 300),
    ]
    sections = (
        "<section><h2>{}</h2><div><p>{}</p><p>{}</p></div></section>" * 2
    ).format(*lines)
    assert main_text(f"<div>{LINKS}</div><div>{TITLE}{sections}</div>").split("\n") == [
        LINES[0],
        *lines,
    ]


def test_keeps_forum_thread_when_it_is_main_content():
    assert generate_text(7, 90, "bb") in main_text(f"{TITLE}<div>{POSTS}</div>")


def test_preserves_all_article_content():
    page = (
        "<article><p> One\n\t<b>bo</b>ld &amp;lt; &#233;&#x41;&nbsp;<span class='ad'>Buy</span>word.</p>"
        '<p><a href="/">All link</a></p><ul><li>a<li>b</ul><blockquote>Said.</blockquote>'
        '<pre>x  = 1 <span class="comment"># why</span></pre><table><tr><td>1<td>2 < 3</table>Tail &c'
    )
    assert (
        main_text(page)
        == "One bold &lt; éA word.\nAll link\na\nb\nSaid.\nx = 1 # why\n1\n2 < 3\nTail &c"
    )


@pytest.mark.parametrize(
    "page",
    ["", "<p> </p>", f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", LINKS, "<script>a"],
)
def test_returns_empty_text_for_page_without_article(page):
    assert main_text(page) == ""


@pytest.mark.parametrize(
    "name", ["comments", "post-comments", "sidebar-content", "sitefooter"]
)
def test_does_not_fall_back_to_boilerplate_when_article_is_missing(name):
    assert main_text(f'<div class="{name}">{NOISE * 40}</div>') == ""


def test_handles_truncated_deeply_nested_and_long_pages():
    assert (
        main_text('<p>Kept.</p><div class="cut')
        == main_text("<p>Kept.</p><!-- cut")
        == "Kept."
    )
    assert main_text("<div>" * 20_000 + "Deep." + "</span>" * 20_000) == "Deep."
    assert main_text("<p>Again, and again." * 30_000).count("\n") == 29_999


def test_handles_arbitrarily_long_numeric_character_references():
    long_reference = "&#" + "9" * 5_000 + ";"
    assert (
        main_text(f'<p title="{long_reference}">&#{"0" * 5_000}65;{long_reference}</p>')
        == "A\N{REPLACEMENT CHARACTER}"
    )


def test_title_element_content_is_not_parsed_as_markup():
    assert (
        main_text(
            f"<head><title>Why a<b holds</title></head><div>{ARTICLE}</div>"
        ).split("\n")
        == LINES
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<script>a</script defer>",
        "<!-- a --!>",
        "<!-->",
        "<!--->",
        "<head><noscript><link></head>",
    ],
)
def test_keeps_content_after_improperly_closed_hidden_markup(opening):
    assert main_text(f"{opening}<p>One,</br>two.</p>") == "One,\ntwo."


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <a href=x> </a> <![ <!-- < > & &# x , <nav>".split()
        )
    )
)
def test_malformed_markup_produces_trimmed_blocks(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_preserves_edge_case_rows(spark):
    rows = [
        (1, "<p>Same.</p>", "old"),
        (1, "<p>Same.</p>", "old"),
        (None, None, None),
        (2, "", "old"),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, html string, text string")
    )
    result_df = extract_main_text(pages_df)
    assert collect_sorted_rows(result_df.select("page_id", "text")) == [
        (None, ""),
        (1, "Same."),
        (1, "Same."),
        (2, ""),
    ]
    assert_extra_columns_unchanged(result_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_returns_text_blocks_of_each_article(spark, tables):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = (
        (page.page_id, page.url, extract_article_text(page.html))
        for page in load(spark, tables, "pages").collect()
    )
    result_df = page_texts(spark, tables)
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, len(row[2])) for row in expected
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df.filter("n_chars > 9")).count("EvalPython") == 1
    )

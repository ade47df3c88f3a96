"""Tests for HTML text extraction. The pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm.html_extraction import BlockRules, extract_text
from citeloom.llm.queries import page_texts
from citeloom.sources.literals import create_local_df
from tests.llm.texts import read_sample_rows
from tests.support import rows_of, sample_folder

FIRST_PARAGRAPH = "The river rose in the night, and by the morning it was at the door of the mill that stands on the bank."
SECOND_PARAGRAPH = "It is not the first time that the water has come so far, but it was the worst that we have seen in years."
main_text = BlockRules().main_text


def test_removes_tagged_boilerplate_even_inside_article():
    page = f"""<html><head><title>Title</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookie-notice">{SECOND_PARAGRAPH}</div>
        <main><p>Teaser</p><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class="box ad">{SECOND_PARAGRAPH}</div>
        <p>So <span class=advert>Buy</span><a href="/x">it</a> was, and it stayed so.<script>x = "</p>"</script>
        <ul><li><a href=/1>Read more</a><li><a href=/2>And more</a></ul><p hidden>Unseen<p>The end.
        <form><label>Mail</label></form><section class="comments"><article><p>{SECOND_PARAGRAPH}</article></section>
        </article></main><aside>{SECOND_PARAGRAPH}</aside><footer>{SECOND_PARAGRAPH}</footer>"""
    assert (
        main_text(page)
        == f"Flood\n{FIRST_PARAGRAPH}\nSo it was, and it stayed so.\nThe end."
    )


def test_untagged_short_blocks_are_classified_by_adjacent_blocks():
    page = f"""<div><a href=/>Home</a> | <a href=/n>News</a></div><div>Tuesday</div><div><a href=/l>Log in</a></div>
        <h2>Flood</h2><div><p>{FIRST_PARAGRAPH}</p><blockquote><p>Run!</p></blockquote><p>{SECOND_PARAGRAPH}</p><p>Too late.</p></div>
        <div>Share</div><div>cheap flights hotels insurance loans mortgages casino bonus watches pills phones cars</div>
        <div>© Example</div>"""
    assert (
        main_text(page)
        == f"Flood\n{FIRST_PARAGRAPH}\nRun!\n{SECOND_PARAGRAPH}\nToo late."
    )


def test_keeps_paragraph_without_stop_words_when_sibling_is_content():
    numeric_text = " ".join(map(str, range(40)))
    page = f"<div><p>{FIRST_PARAGRAPH}<p>{numeric_text}</div><div><p>{numeric_text} and more</div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n{numeric_text}"


@pytest.mark.parametrize("body", ["main", "div"])
@pytest.mark.parametrize("card", ["article", "div class=post", "div class=story"])
@pytest.mark.parametrize("teaser", ["Teaser", SECOND_PARAGRAPH], ids=["short", "long"])
def test_tagged_teaser_does_not_replace_main_content(body, card, teaser):
    page = f"<{body}><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Too late.</{body}><div class=more><{card}><p>{teaser}"
    assert main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\nToo late.\n{teaser}"


def test_stop_word_filter_drops_keyword_spam_in_article_but_keeps_code_and_other_languages():
    keywords = "cheap flights hotels insurance loans mortgages casino bonus watches pills phones cars"
    code = "level += rain(hour) * area; " * 3 + "flood()"
    cjk_text = "漢字" * 40 + "。"
    page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 3}<div>{keywords}</div><pre>{code}</pre><div>{cjk_text}</div>"
    assert main_text(page).split("\n") == [
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        code,
        cjk_text,
    ]


def test_keeps_content_inside_page_level_form_and_headline_inside_header():
    page = f"<form><main><article><header><h1>Flood</h1><p>By a reporter</header><p>{FIRST_PARAGRAPH}</article></main></form>"
    assert main_text(page) == f"Flood\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><div class=menu>Home</div><div>{}</div>{}</form>",
        "<div class=header><h1>Site</h1></div><div class=content-sidebar-wrap><article>{}</article>{}</div>",
        "<div class='page header-fixed'><div id=sidebarLayout>{}{}",
        "<article class='post comments-open'>{}{}</article><div>© Example</div>",
    ],
    ids=range(4),
)
def test_keeps_content_inside_wrapper_that_resembles_boilerplate(layout):
    page = layout.format(
        f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
        "<div class=sidebar><p>On the side</div>",
    )
    assert main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_text_heavy_boilerplate_is_not_treated_as_wrapper():
    long_html = f"<p>{SECOND_PARAGRAPH}" * 5
    assert (
        main_text(
            f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<div id=comments><h1>Yours</h1>{long_html}</div>"
        )
        == f"Flood\n{FIRST_PARAGRAPH}"
    )
    assert (
        main_text(
            f"<div class=header><h1>Site</h1></div><div class=cookies>{long_html}</div>"
        )
        == ""
    )
    assert main_text(f"<footer><h1>Site</h1>{long_html}</footer>") == ""


@pytest.mark.parametrize(
    "name", ["sideBar", "adSlot", "commentList", "SIDEBAR", "CookieNotice"]
)
def test_matches_boilerplate_class_names_regardless_of_casing(name):
    assert (
        main_text(
            f"<article class=hasComments><p>{FIRST_PARAGRAPH}<div CLASS={name}>{SECOND_PARAGRAPH}</div>"
        )
        == FIRST_PARAGRAPH
    )


def test_keeps_headings_from_header_class_inside_article():
    header = "<div class=entry-header><div><h1>A <i>flood</i></h1></div><p>By a reporter</div>"
    page = f"<article>{header}<p>{FIRST_PARAGRAPH}<h2 class=section-header>Before</h2><p>{SECOND_PARAGRAPH}<aside><h1>More</h1></aside>"
    assert main_text(page) == f"A flood\n{FIRST_PARAGRAPH}\nBefore\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "heading", ["Comments", "3 comments", "Kommentare (2)", "Leave a Reply"]
)
def test_removes_untagged_comment_section_by_heading(heading):
    page = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<h2>{heading}</h2><h3>A reader</h3><p>{SECOND_PARAGRAPH}<h2>Update</h2><p>{FIRST_PARAGRAPH}"
    assert main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\nUpdate\n{FIRST_PARAGRAPH}"


def test_keeps_article_titled_comments():
    page = f"<article><h1>Comments</h1><p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}<h2>2 comments</h2><p>{FIRST_PARAGRAPH}"
    assert (
        main_text(page) == f"Comments\n{FIRST_PARAGRAPH}\nComments\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p>a &amp;amp; b &lt;p&gt; &#x1F600;&#233; &bogus; &amp",
            "a &amp; b <p> 😀é &bogus; &",
        ),
        ("<p> a\n\t b&nbsp;c <p>\n<p>d", "a b c\nd"),
        (
            "<P>un<B>broken</b><!-- <p>no --> word<br>next<br> <br>block",
            "unbroken word next\nblock",
        ),
        ("<p title='a > b'>1 < 2 and 3 > 2</i></div>after", "1 < 2 and 3 > 2\nafter"),
        (
            "<ul><li class=ad>no<li>yes</ul><table><tr><td class=ad>no<td>too</table>",
            "yes\ntoo",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        ("<p>kept<svg/> too<a href='cut off", "kept too"),
        (f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;", "� A"),
        ("<p>" + "漢字 " * 80, "漢字 " * 79 + "漢字"),
    ],
    ids=range(9),
)
def test_parses_markup_and_character_references(inside, text):
    assert main_text(f"<article>{inside}") == text


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>x", "<", "<a b='", "<!--", "</p>", '<a x="', "<p>x", "<form><h1>x"],
)
def test_parses_large_malformed_pages_in_linear_time(unit):
    main_text(unit * 100_000)


MARKUP_PARTS = [
    *"< > / <! -- = ' \" & # ; p a br li article script nav class 1 x".split(),
    " ",
    "\n",
]


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_PARTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(parts):
    text = main_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_pages_without_main_text_yield_empty_string(spark):
    pages_df = create_local_df(
        spark,
        enumerate([None, "", "<nav>Home</nav>", "<article>é😀"]),
        "page_id long, html string",
    )
    assert rows_of(extract_text(pages_df), "text", "n_chars") == [
        ("", 0),
        ("", 0),
        ("", 0),
        ("é😀", 2),
    ]


def test_page_texts_extracts_articles_from_sample_data(spark):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = sorted(
        (*keys, extract_article_text(page))
        for *keys, page in read_sample_rows("pages", "page_id", "url", "html")
    )
    assert rows_of(page_texts(spark, sample_folder("sf0.01"))) == [
        (*row, len(row[2])) for row in expected
    ]

"""Tests for article text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.main_text import extract
from tests.llm.corpora import read_rows, write_corpus

A, B, C = (
    f"{name} paragraph, with a comma or two, runs on for a while." for name in "ABC"
)
BOILERPLATE_TEXT = (
    "Noise that is long, wordy, chatty, full of commas, and still no part of the story. "
    * 3
)
LINK_LIST_HTML = "<ul>" + f"<li><a href='/'>{BOILERPLATE_TEXT}</a>" * 4 + "</ul>"
ARTICLE_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main>{ARTICLE_HTML}</main>"
    f"<aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>",
    "nameless containers": f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights kept.</div>",
    "named furniture": f"<div class='cookieNotice'>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div>"
    f"<div id='comments'><article><p>{BOILERPLATE_TEXT * 5}</p></article></div>",
    "furniture inside": f"<article><p>{A}<span class='ad'><span>Buy</span> it</span></p>"
    f"<div class='ad-slot'>{BOILERPLATE_TEXT}</div><form><p>{BOILERPLATE_TEXT}</p></form><p>{B}</p>{LINK_LIST_HTML}"
    f"<p hidden>{BOILERPLATE_TEXT}</p><script>a = '</p><p>';</script><!-- <p>x</p> --><p>{C}</p></article>",
    "split over siblings": f"<div class='part'><p>{A}</p><p>{B}</p></div><div>{LINK_LIST_HTML}</div>"
    f"<div class='part'><p>{C}</p></div>",
    "lead outside": f"<div><p>{A}</p><div class='story'><p>{B}</p><p>{C}</p></div></div>",
    "sections": f"<article><section><div><p>{A}<p>{B}</div></section><div>{C}</div></article>",
    "wrapped paragraphs": "".join(
        f"<div><div><p>{text}</p></div></div>" for text in (A, B, C)
    ),
    "page-wide form": f"<form><div class='sidebar-layout'><main>{ARTICLE_HTML}</main></div></form>",
    "state in a class": f"<div class='has-sidebar no-ads'>{ARTICLE_HTML}</div>",
    "layout table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}</table>",
    "unclosed tags": f"<title>T</title><article><p><b>{A}<br><ul><li>{B}<li>{C}",
    "bare text": f"{A}<hr>{B}</p>{C}",
    "deep nesting": "<div>" * 5_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract(LAYOUTS[layout]) == f"{A}\n\n{B}\n\n{C}"


def test_decodes_entities_normalizes_whitespace_and_keeps_short_blocks():
    page = (
        "<article><h1 id='ads'> Fish &amp; chips </h1><p>un<i>bro</i>ken\n\t line<br>next</p>"
        "<p> </p><p>&lt;b&gt; &#233;&#x1F600; &amp;amp;</p><p><a href='/'>Link</a></p>"
        "<p>.</p><p>.</p></article>"
    )
    blocks = [
        "Fish & chips",
        "unbroken line next",
        "<b> é\U0001f600 &amp;",
        "Link",
        ".",
        ".",
    ]
    assert extract(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "page",
    [
        "",
        LINK_LIST_HTML,
        f"<div class='ad'>{BOILERPLATE_TEXT}</div><article></article>",
    ],
)
def test_page_without_article_returns_empty_string(page):
    assert extract(page) == ""


HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <li> <td> </tr> <h1> <nav> </nav> </a> </body>".split()
HTML_FRAGMENTS += [
    "<a href>",
    "<span class=ad>",
    "<![x",
    "<!--",
    "<script>",
    "<svg/>",
    "<",
    ">",
    "&#",
]
HTML_FRAGMENTS += [f"&#{'9' * 5000};", "word, ", "\0"]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_blocks(fragments):
    text = extract("".join(fragments))
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


def test_extracts_exact_article_from_realistic_pages(spark, typical_dir):
    expected = {}
    for page_id, _, page in read_rows(typical_dir, "pages"):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            re.sub("<[^>]*>", " ", block) for block in re.split("<p>|<h1>", article)
        ]
        normalized = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page_id] = "\n\n".join(filter(None, normalized))
    actual_df = queries.page_texts(spark, typical_dir).select("page_id", "text")
    assert dict(actual_df.collect()) == expected


def test_handles_edge_case_rows(spark, tmp_path, empty_corpus):
    long_text = "\n\n".join([A] * 20_000)
    pages = [(1, None, None), (None, "u", ""), *[(2, "u", "\U0001f600")] * 2]
    pages.append((3, "u", f"<p>{A}" * 20_000))
    expected = [(1, None, "", 0), (None, "u", "", 0), *[(2, "u", "\U0001f600", 1)] * 2]
    actual = queries.page_texts(spark, write_corpus(tmp_path, pages=pages)).collect()
    assert Counter(actual) == Counter([*expected, (3, "u", long_text, len(long_text))])
    assert queries.page_texts(spark, empty_corpus).collect() == []

"""Tests for main-text extraction from synthetic HTML pages."""

import pytest

from forecourt.llm.extraction import extract_main_text, extract_page_text
from tests.llm.corpus import (
    collect_and_check_passthrough,
    table,
    text,
    with_conflicting_columns,
)

ONE, TWO, THREE = (
    f"{text(i, 15)}, {text(-i, 15)}. {text(i + 9, 20)}." for i in (1, 2, 3)
)
BODY = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE_BLOCKS = ["Title", ONE, "Short.", TWO, THREE]
LINKS = "<ul>" + "<li><a href='/x'>Somewhere else</a></li>" * 30 + "</ul>"
COMMENTS_HTML = f"<p>{text('talk', 40)}, {text('more', 40)}.</p>" * 9

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>"
    f"<h1>Title</h1>{BODY}</article><section id='comments'>{COMMENTS_HTML}</section></main>"
    f"<aside>{COMMENTS_HTML}</aside><footer>End",
    "meaningless names": f"<div class=a>{LINKS}</div><div class=b><p>We use biscuits. Accept?</div>"
    f"<div class=c><h1>Title</h1><div class=d>{BODY}</div></div><div class=e><h3>More</h3>"
    f"<p>A teaser here.</p><p>And another one.</p></div><div class=f>Copyright, the owner.</div>",
    "furniture inside": f"<article><header><h1>Title</h1></header><div class=ad-slot>Buy!</div>"
    f"{BODY}<form><p>Your address, please.</p></form>{LINKS}<div class=userComments>{COMMENTS_HTML}</div>"
    "<p hidden>Unseen.</p><p style='display: none'>Unseen.</p></article>",
    "wrapped in a form": f"<form><div class='sidebar-layout'><div><h1>Title</h1>{BODY}</div>"
    f"<div class=sidebar>{COMMENTS_HTML}</div></div></form>",
    "unmarked comments": f"<div class=a><h1>Title</h1>{BODY}</div><div class=b><h3>Say more</h3>"
    + f"<div class=c><b>A reader</b><p>{text('reply', 30)}, {text('on', 30)}.</p></div>"
    * 12,
    "paragraphs as divs": f"<div><div>Good morning.</div></div><div class=a><h1>Title</h1>"
    f"<div>{ONE}</div><ul><li>Short.</ul><div>{TWO}</div><div>{THREE}</div></div>",
    "table": f"<table><tr><td class=left>{LINKS}<td><h1>Title</h1>{BODY}</table>",
    "unclosed": f"<head><title>T</title><style>p{{}}</style><script>x='</p><p>no'</script><body>"
    f"<!-- <p>no --><![if x]><![bad]><h1>Title</h1><p><b>{ONE}<br><p>Short."
    f"<p>{TWO}</i></div><p>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == ARTICLE_BLOCKS


def test_smoothing_keeps_lists_quotes_and_tables_between_paragraphs():
    short_blocks = "<h2>Part</h2><ul><li>a<li>b</ul><blockquote><p>Said.</blockquote>"
    short_blocks += "<table><tr><td>1<td>2</table>"
    actual = extract_page_text(
        f"<div class=x><p>{ONE}</p>{short_blocks}<p>{TWO}</p></div><div class=y><p>Other.</div>"
    )
    assert actual.split("\n\n") == [ONE, "Part", "a", "b", "Said.", "1", "2", TWO]


def test_decodes_html_entities_and_collapses_whitespace_within_block():
    html = "<p> Fish &amp;\n\tchips<br>cost&nbsp;&#8364;5, "
    html += "<a href=x>un</a><em>less</em> &lt;b&gt; &amp;lt; </p>"
    assert extract_page_text(html) == "Fish & chips cost €5, unless <b> &lt;"


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><div class=ad>Buy.</div><article></article>": "",
        "no markup 😀": "no markup 😀",
        "<h1>Only a title</h1>": "Only a title",
        "<div>Tie.</div><section>Tie.</section>": "Tie.\n\nTie.",
        "<div>" * 20_000 + "Deep.": "Deep.",
        f"<p>{ONE}" * 5000: "\n\n".join([ONE] * 5000),
    }
    pages = with_conflicting_columns(
        table(spark, "pages", [(None, html) for html in expected] * 2)
    )
    actual = collect_and_check_passthrough(extract_main_text(pages))
    assert len(actual) == 2 * len(expected)
    assert all(
        row.text == expected[row.html] and row.n_chars == len(row.text)
        for row in actual
    )

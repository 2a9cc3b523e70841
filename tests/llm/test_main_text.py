"""Tests for main-text extraction. Pages outside the sample dataset are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyscout.llm import reports
from keyscout.llm.dom import Node
from keyscout.llm.main_text import article_of, composite_density, extract_main_text
from keyscout.llm.tables import SCHEMAS, read_table
from tests.support import collect_rows

ARTICLE_LINES = [
    "The river rose through the night and by morning had covered the lower meadows and the old towpath beside them.",
    "Nobody was hurt.",
    "Engineers said that the new weir had held, although two of its gates will have to be lifted out and repaired.",
    "The council meets on Friday to decide who pays for the work, and whether the towpath is to be raised at last.",
]
ARTICLE_HTML = "".join(f"<p>{line}</p>" for line in ARTICLE_LINES)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World", "Sport", "Weather", "About")
)
COMMENT_HTML = (
    "<p>"
    + "I have said for years that this would happen and nobody would listen to me. "
    * 12
    + "</p>"
)
COOKIE_NOTICE = "We use cookies to measure our audience and to show you offers."
HEADLINE_HTML = "<h1>Flood</h1>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Daily</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>
        <header>{HEADLINE_HTML}</header>{ARTICLE_HTML}<aside>{COOKIE_NOTICE}</aside><footer>Filed under news</footer></article>
        <section id="comments"><article>{COMMENT_HTML}</article></section></main><footer>{COMMENT_HTML}</footer>""",
    "class names": f"""<div class="cookie-bar">{COOKIE_NOTICE}</div><div class="page has-sidebar"><div class="post">{HEADLINE_HTML}
        <div class="post-body">{ARTICLE_HTML}<div class="adSlot">{COOKIE_NOTICE}</div></div></div><div class="sidebar">{COMMENT_HTML}</div>
        <div class="comment-list">{COMMENT_HTML * 3}</div></div>""",
    "bare divs": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>{COOKIE_NOTICE}</div><div>{HEADLINE_HTML}{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul></div>
        <div><div><a href="/u">Sam</a> Well said.</div><div><a href="/v">Kim</a> I agree.</div></div>
        <div>© Daily</div>""",
    "a table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{HEADLINE_HTML}{ARTICLE_HTML}<tr><td>© Daily</table>",
    "a form around everything": f"""<form><nav>{NAV_LINKS_HTML}</nav><div>{HEADLINE_HTML}{ARTICLE_HTML}</div><label>Search</label>
        <select><option>All</select><button>Go</button></form>""",
    "unmarked comments": f"<div><article>{HEADLINE_HTML}{ARTICLE_HTML}</article><div>{COMMENT_HTML * 2}</div></div><form>{COMMENT_HTML}</form>",
    "sections": f"""<ul>{NAV_LINKS_HTML}</ul><div>{HEADLINE_HTML}<section><p>{ARTICLE_LINES[0]}</p></section><section><p>{ARTICLE_LINES[1]}</section>
        <section><p>{ARTICLE_LINES[2]}<p>{ARTICLE_LINES[3]}</section></div>""",
    "line breaks": f"<ul>{NAV_LINKS_HTML}</ul><div>{HEADLINE_HTML}{'<br><br>'.join(ARTICLE_LINES)}</div>",
    "an unclosed menu": f"<nav><ul>{NAV_LINKS_HTML}</ul><article>{HEADLINE_HTML}{ARTICLE_HTML.replace('</p>', '<b>')}",
    "a separate heading": f"<ul>{NAV_LINKS_HTML}</ul><div><div>{HEADLINE_HTML}</div><div>{ARTICLE_HTML}</div></div><div>© Daily</div>",
    "a named heading": f'<div><div class="entry-header">{HEADLINE_HTML}</div><div>{ARTICLE_HTML}</div></div>',
    "nested articles": f"<article>{HEADLINE_HTML}{ARTICLE_HTML}<section><article>{COMMENT_HTML}</article></section></article>",
    "no containers": HEADLINE_HTML + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>Daily</title><style>p{}</style><script>write("<p>no</p>")</script></head>'
    assert article_of(head + LAYOUTS[layout]).split("\n") == ["Flood", *ARTICLE_LINES]


def test_density_threshold_includes_second_article_block():
    page = f"<ul>{NAV_LINKS_HTML}</ul><div><div>{ARTICLE_HTML}</div></div><div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Top</div>"
    assert article_of(page).split("\n") == ARTICLE_LINES * 2


def test_headline_distinguishes_short_article_from_unmarked_boilerplate():
    boilerplate = f"<div>{COOKIE_NOTICE}</div><ul>{NAV_LINKS_HTML}</ul>"
    assert (
        article_of(
            f"{boilerplate}<div>{HEADLINE_HTML}<p>{ARTICLE_LINES[0]}</p></div>{boilerplate * 2}"
        )
        == f"Flood\n{ARTICLE_LINES[0]}"
    )


def test_normalizes_blocks_and_preserves_visible_text():
    page = """<article><p> Fish &amp;amp;\n\t<i>ch</i>ips&nbsp;&#233;&#x20AC; <a href="/">here</a><!-- no --></p>
        <p>&nbsp;
        <p hidden>no<p style="display: none">no</p><p>x</p><p>x</p><p><a href="/">One link</a></p><ul><li>a<li>b</ul>
        <pre>1 &lt; 2 <span class="comment"># yes</span></pre><svg><title>no</title><text>no</text></svg></article>"""
    assert article_of(page).split("\n") == [
        "Fish &amp; chips é€ here",
        "x",
        "x",
        "One link",
        "a",
        "b",
        "1 < 2 # yes",
    ]


def test_composite_density_matches_formula():
    body = Node("body", None, chars=1_000, link_chars=200)
    paragraph = Node("p", body, chars=300, link_chars=20, tags=3, links=2)
    menu = Node("ul", body, chars=50, link_chars=50)
    assert composite_density(paragraph, body) == pytest.approx(
        100 * math.log(22.5, math.log(6_000 / 280 + 60 + math.e))
    )
    assert composite_density(menu, body) == 0


FRAGMENTS = "<p> </p> <a> </a> <div> </div> <li> <td> <h1> </h2> <nav> <svg> <br/> <![ <!-- --> <script> < & &# x é"


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS.split()), max_size=30))
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in article_of("".join(fragments)).splitlines()
    )


def test_extracts_text_from_edge_case_pages(cluttered):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{COOKIE_NOTICE}</footer>", ""),
        ("just text", "just text"),
        ("just text", "just text"),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        (ARTICLE_HTML * 5_000, "\n".join(ARTICLE_LINES * 5_000)),
    ]
    result_df = extract_main_text(
        cluttered([(None, None, page) for page, _ in cases], SCHEMAS["pages"])
    )
    assert collect_rows(result_df) == [(None, None, text) for _, text in cases]
    assert extract_main_text(cluttered([], SCHEMAS["pages"])).isEmpty()


def test_report_extracts_article_from_each_sample_page(spark, sample):
    expected = []
    for page_id, url, page in collect_rows(read_table(spark, sample, "pages")):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_rows(reports.page_main_text(spark, sample))) == sorted(
        expected
    )

"""Tests for main-text extraction from synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm.html_extraction import extract_main_text, select_content_paths
from farelens.llm.page_layout import PageLayout
from tests.llm.made_up import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    "< > </ <![ <!-- --> <p> </p> <div </div> <a> <li> <td> &# &am = ' x".split()
)
ARTICLE_TEXT = generate_text(1, 80)
PAGE_TEMPLATE = """<!DOCTYPE html><html><head><title>Tab</title><style>p {{ margin: 0 }}</style>
<script>var closing = "</p></div>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div>
<nav><ul><li><a href=/>Home<li><a href=/about>About</ul></nav><!-- <p>remark</p> -->
{}<aside>Aside</aside><form><label>Mail</label><input></form><footer>&copy; Site</footer>"""


@pytest.mark.parametrize(
    "body, expected",
    [
        (
            "<article><h1>A &amp; B</h1><p>x&lt;y&#33;\n &eacute;<p><b>bo</b>ld<br>next</article>",
            "A & B x<y! é bold next",
        ),
        (
            "<article><header><h1>Title</h1></header><section>One</section><div>Two</article>",
            "Title One Two",
        ),
        (
            f"<div class=post><p>{ARTICLE_TEXT}<div class='ad-slot'>Buy</div><p>See <a>this</a>.</div>",
            f"{ARTICLE_TEXT} See this.",
        ),
        (
            f"<main><p>Short.<div id=comments><article><p>{ARTICLE_TEXT}</article></div></main>",
            "Short.",
        ),
        (
            f"<table><tr><td><a>One</a> <a>Two</a><td>{ARTICLE_TEXT}<td>Small print</table>",
            ARTICLE_TEXT,
        ),
        (
            "<article><p class=promo>Buy<p>Kept <i hidden>no</i><ul><li>a<li>b</ul></article>",
            "Kept a b",
        ),
        (
            "<form><main><p>Inside a page-wide form</p></main></form>",
            "Inside a page-wide form",
        ),
        (
            "<form><div role=main><p>Marked by its role</p></div></form>",
            "Marked by its role",
        ),
        (
            "<div class=layout-with-sidebar><p>Story</p><div class=sidebar>More</div></div>",
            "Story",
        ),
        (
            f"<div class=site-header>Site</div><div><div class=post-header>Title</div><p>{ARTICLE_TEXT}",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            "<div class='page sidebar-right'><article class=comments-open><h1>Title</h1><p>Story"
            "<div class=comments>Hi</div></article><div class=sidebar>More</div></div>",
            "Title Story",
        ),
        (
            "<form><article><h1>Title</h1><button>Send</button></article></form>",
            "Title",
        ),
        ("<aside><article><h1>Teaser</h1></article></aside>", ""),
        (
            "<div class=related><article><h1>Next</h1></article></div><article>Own</article>",
            "Own",
        ),
        ("<div>" * 5_000 + "Deep", "Deep"),
        ("<p>a&#" + "9" * 5_000 + ";b", "a\ufffdb"),
        ("", ""),
    ],
    ids=range(17),
)
def test_extracts_main_text_from_single_page(body, expected):
    assert PageLayout(PAGE_TEMPLATE.format(body)).text_under(()) == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    page = PageLayout("".join(fragments))
    assert (page.best_path() is None) == (page.text_under(["body"]) == "")


def test_host_content_path_selects_article_over_longer_comments(corpus, collected):
    def build_page(page_id, article, comments):
        body = f"<div class='box item-{page_id}'><p>{article}</div><div class=more>{comments}</div>"
        return PAGE_TEMPLATE.format(body)

    rows = [
        (n, f"https://A.example:8/{n}", build_page(n, generate_text(n), "Hello"))
        for n in range(12)
    ]
    rows += [
        (n, "http://a.example?q", f"<main>{generate_text(n)}</main>")
        for n in range(12, 15)
    ]
    outlier_html = build_page(15, "Brief.", ARTICLE_TEXT)
    rows += [
        (15, "http://user@a.example/", outlier_html),
        (16, "http://b.example/", outlier_html),
    ]
    pages_df = corpus(rows, PAGES_SCHEMA)
    assert select_content_paths(pages_df).collect() == [
        ("a.example", ["body div.box", "body main"])
    ]
    texts = [row.text for row in collected(extract_main_text(pages_df), "page_id")]
    assert texts == [*(generate_text(n) for n in range(15)), "Brief.", ARTICLE_TEXT]


def test_handles_nulls_ties_duplicates_and_long_pages(corpus, collected):
    paragraphs = [generate_text(n) for n in range(3_000)]
    left = "<div class=a>aaaa</div><div class=b>b</div>"
    right = "<div class=a>a</div><div class=b>bbbb</div>"
    rows = [
        (1, None, "plain\n text"),
        (2, "?", None),
        (3, "", ""),
        (4, "//c", "<p>".join(paragraphs)),
    ]
    rows += [
        (5, "//tie", left),
        (5, "//tie", left),
        (6, "//tie", right),
        (None, "//tie", right),
    ]
    texts = [
        row.text
        for row in collected(extract_main_text(corpus(rows, PAGES_SCHEMA)), "page_id")
    ]
    assert texts == [
        "plain text",
        "",
        "",
        " ".join(paragraphs),
        "aaaa",
        "aaaa",
        "a",
        "a",
    ]


def test_empty_input(corpus):
    assert extract_main_text(corpus([], PAGES_SCHEMA)).collect() == []

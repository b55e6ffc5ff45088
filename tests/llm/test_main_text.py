"""Tests for main-text extraction. The HTML pages defined here are synthetic."""

import html
import re
from collections import Counter

import pytest

from smogmill.llm import queries
from smogmill.llm.html_outline import Outline
from smogmill.llm.main_text import get_top_paths_by_host, with_main_text
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    to_multiset,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head>
<body class="sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div id="cookie-notice">We use cookies and a great many words to say so.</div>
<div class="page has-sidebar"><article><header><h1>Head&shy;line</h1></header>
<div class="body"><p>First <b>bo</b>ld\n  <a href="x>y">link</a>.<br>Next &amp;lt; &#228;<p>Second
<div class="ad">Buy</div><script>var t="</p><p>no";</script><!-- <p>no</p> -->
<ul><li>item<li><a href="/more">More stories</a></ul><form><p>Sign up</form>1 < 2</div>
<section class="comments"><article><p>A remark, longer than all the rest.</article></section>
</article><aside>Side</aside></div><footer>Foot</footer></body></html>"""


def extract_container_text(page):
    outline = Outline(page)
    return outline.text(outline.best_container())


@pytest.mark.parametrize(
    "page, text",
    [
        (
            BOILERPLATE_HTML,
            "Head\xadline First bold link. Next &lt; ä Second item 1 < 2",
        ),
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
        (
            "<MAIN><P>a</P><P hidden>b</P><p style='display: none'>c<p>d&nbsp; e",
            "a d e",
        ),
        (
            "<div><section>one</section><section>two</section><section>seventeenth</section></div>",
            "one two seventeenth",
        ),
        ("<article>cut off <a href='x", "cut off"),
        ("<p>a</span></div>b<script>never closed", "ab"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        ("<div>" * 50_000 + "deep" + "<b>" * 50_000 + "</i>" * 50_000, "deep"),
        (
            "<div><div><h1>Title</h1></div><div>A longer story.</div></div>Rest",
            "Title A longer story.",
        ),
        (
            "<form><div class=sidebar-left><article>Story</article><p>Side</div></form>",
            "Story",
        ),
        (
            "<div>Story<div class=userComments><article>A long remark</article></div></div>",
            "Story",
        ),
        (
            "<div class=commentary><p><a>Home</a> | <a>News</a><p><a>Source</a><p>Story",
            "Source Story",
        ),
    ],
    ids=range(13),
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_container_text(page) == text


def test_handles_deep_nesting_and_oversized_character_reference():
    outline = Outline("<div>" * 50_000 + f"a&#{'9' * 5_000};")
    path = outline.path(outline.best_container())
    assert outline.text(outline.best_container([path])) == "a\N{REPLACEMENT CHARACTER}"


def layout(story_id, story_text):
    teaser = "Unmarked words about the site that outweigh a short story."
    return f'<div class="left">{teaser}</div><div class="story-{story_id} wide"><p>{story_text}</div>'


def test_top_host_path_overrides_page_heuristic_for_short_article(
    spark, many_partitions
):
    long_text = " ".join(["A long story."] * 20)
    rows = [
        (n, f"https://user@News.example:80/{n}", layout(n, long_text)) for n in range(5)
    ]
    rows += [
        (5, "http://news.example/short", layout(55, "Short.")),
        (6, "http://news.example/other", "<main>Another layout.</main>"),
        (7, "http://news.example/lost", None),
        (8, None, layout(8, long_text)),
        (8, None, layout(8, long_text)),
        (None, "not a url", ""),
        (9, "http://alone.example/", "<p>" + "word " * 400_000),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows).repartition(3), "text"
    )
    assert extract_container_text(rows[5][2]) != "Short."
    assert get_top_paths_by_host(pages_df).collect() == [
        ("news.example", ["div.story-#.wide"])
    ]
    expected_texts = [long_text] * 5 + [
        "Short.",
        "Another layout.",
        "",
        long_text,
        long_text,
        "",
        ("word " * 400_000)[:-1],
    ]
    extracted_df = with_main_text(pages_df)
    assert to_multiset(extracted_df, "page_id", "text") == Counter(
        zip((row[0] for row in rows), expected_texts)
    )
    assert_conflicting_columns_preserved(extracted_df)


def test_tied_paths_are_ordered_by_name(spark):
    rows = [(n, "//host/", f"<div class={'ba'[n % 2]}>text</div>") for n in range(4)]
    assert get_top_paths_by_host(
        create_df(spark, PAGES_SCHEMA, rows)
    ).first().paths == ["div.a", "div.b"]


def test_page_texts_extracts_article_from_every_page(spark, medium_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    pages = read_table_rows(medium_dir, "pages", "page_id", "url", "html")
    expected = Counter(
        (page_id, url, *extract_article(page)) for page_id, url, page in pages
    )
    assert to_multiset(queries.page_texts(spark, medium_dir)) == expected

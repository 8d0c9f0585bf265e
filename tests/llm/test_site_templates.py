"""Tests for main text extraction. All inline pages, including those with malformed HTML, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from squallcast.llm import queries, site_templates
from squallcast.llm.page import Page
from squallcast.llm.site_templates import extract_main_text
from tests.llm.corpus import documents, sort_rows

PAGES_SCHEMA = "page_id long, url string, html string"
SAMPLE_TAGS = "<p> </p> <article> <main> </div> <div> <li> <td> <nav> <form> <a> <h1> </h1>".split()

EXPECTED_TEXT_BY_HTML = {
    "<p>a \n\t b&nbsp;<b>c</b>d<p>&lt;e&gt; &amp;amp; &#x1F600;<br>f": "a b cd\n<e> &amp; 😀\nf",
    '<title>t</title><script>a="</p><p>"</script ><style>p{}</style><!-- <p>no --><P title="a>b">1 < 2': "1 < 2",
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>": "a\nb\nc\nd\ne\nf",
    "<header>site</header><article><header><h1>T</h1></header>x<footer>tags</footer></article>out": "T\nx",
    "<nav>m</nav><main><p>a<div class='ad-slot'>buy</div><form>f<input></form><p hidden>h<p>b</main>": "a\nb",
    "<article>post</article><section id=comments><article>a much longer remark</article></section>": "post",
    "<div class=post>post</div><div class='commentList'><article>remark</article></div><aside>side</aside>": "post",
    "<div class='content-sidebar-wrap'><article>post</article><div class=sidebar>side</div></div>": "post",
    "<article class='post comments-open'><h2 id=related-work>Related work</h2></article>by": "Related work",
    "<body class=menu><div class=has-sidebar><div role=alert>cookies</div>text</div>": "text",
    "<div><a href=/>Home</a> <a href=/a/>About</a></div><p>See <a href=x>this</a>.": "See this.",
    "<div class=a><h1>T</h1><p>first part<p>second part</div><div class=b><p>remark</div><div class=a>end</div>": (
        "T\nfirst part\nsecond part\nend"
    ),
    "<div class=a><h1>T</h1><p>a rather long lead</div><div class=b><p>body</div>": "T\na rather long lead\nbody",
    "<article><h2>teaser for another</h2></article><article><h1>T</h1>x</article>": "T\nx",
    "<div class='sidebar-left'><h1>T</h1>text<div class=sidebar>s</div></div>": "T\ntext",
    "<form><div>all of the page</div></form>": "all of the page",
    "<b><div class=ad>one</b> advert</div><p style='display: none'>x</p></span>text<script>cut off": "text",
    "a&#" + "9" * 5_000 + ";b&#000000000065;": "a�bA",
}


def non_semantic_page(page_number: int, article: str) -> str:
    """Build a page with no semantic markup to distinguish the main content from boilerplate."""
    return (
        f"<div class=x{page_number}><span>Welcome to our site</span></div><div>Offer {page_number % 2}</div>"
        f"<div>{article}</div><p>All rights reserved"
    )


def texts(spark, rows) -> dict:
    return dict(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    EXPECTED_TEXT_BY_HTML.items(),
    ids=range(len(EXPECTED_TEXT_BY_HTML)),
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).main_text() == text


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*"<>/ =\"'!-&#a", *SAMPLE_TAGS])))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = Page("".join(fragments)).main_text()
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<b><div></b>", "<li><ul>", "<p><td><div>", '<a b="']
)
def test_parses_deep_nesting_without_recursion_or_quadratic_time(opening):
    assert Page("<p>first</p>" + opening * 40_000).main_text() == "first"


@pytest.mark.parametrize("broadcast_up_to", [0, 100])
def test_removes_repeated_subtrees_per_host(
    spark, either_way, monkeypatch, broadcast_up_to
):
    monkeypatch.setattr(site_templates, "MAX_BROADCAST_SUBTREES", broadcast_up_to)
    urls = ["https://Big.example/", "http://user@big.example/a?b", "//big.example"]
    rows = [
        (
            n,
            urls[n % 3],
            non_semantic_page(n, f"<p>Story {n}<p>{'Quoted' if n < 4 else n}"),
        )
        for n in range(12)
    ]
    rows += [
        (20, "https://small.example/", non_semantic_page(0, "Alone")),
        (21, None, non_semantic_page(0, "Alone")),
    ]
    full_text = "Welcome to our site\nOffer 0\nAlone\nAll rights reserved"
    expected_articles = {n: f"Story {n}\n{'Quoted' if n < 4 else n}" for n in range(12)}
    assert texts(spark, rows) == expected_articles | {20: full_text, 21: full_text}


def test_duplicate_articles_are_not_treated_as_templates(spark):
    articles = ["Copied"] * 30 + ["One", "Two", "Three"]
    semantic_rows = [
        (n, "//a.example", f"<i>{n}</i><article><p>{text}</article>")
        for n, text in enumerate(articles)
    ]
    non_semantic_rows = [
        (n, "//b.example", f"<div>Menu</div><div><p>{text}</div>")
        for n, text in enumerate(articles, 100)
    ]
    assert texts(spark, semantic_rows + non_semantic_rows) == dict(
        enumerate(articles)
    ) | dict(enumerate(articles, 100))


def test_preserves_near_duplicate_articles_without_semantic_markup(spark):
    article = "The same long story, told again and again. " * 3
    rows = [
        (n, "//a.example", f"<div>Menu</div><h1>Title {n}</h1><div><p>{article}</div>")
        for n in range(4)
    ]
    assert texts(spark, rows) == {n: f"Title {n}\n{article.strip()}" for n in range(4)}


def test_removes_site_wide_boilerplate_inside_articles(spark):
    rows = [
        (n, "//a.example", f"<article><p>The story of day {n}<p>Follow us</article>")
        for n in range(8)
    ]
    assert texts(spark, rows) == {n: f"The story of day {n}" for n in range(8)}


def test_removes_section_specific_templates_on_large_host(spark):
    sections = [
        (1_000, "<main><p>Story {}<p>Notice</main>", "Story {}"),
        (100, "<div>Offer</div><p>Story {}", "Story {}"),
        (1_000, "<article><p>Story {}<p>Reprinted</article>", "Story {}\nReprinted"),
        (9_000, "<p>Story {}", "Story {}"),
    ]
    pages = list(
        enumerate(
            (markup, text) for count, markup, text in sections for _ in range(count)
        )
    )
    rows = [(n, "//a.example", markup.format(n)) for n, (markup, _) in pages]
    assert texts(spark, rows) == {n: text.format(n) for n, (_, text) in pages}


def test_returns_one_row_per_edge_case_input_row(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "//a", ""),
        (2, "::", "<p>a"),
        (2, "::", "<p>word " * 100_000),
    ]
    result = extract_main_text(documents(spark, rows, PAGES_SCHEMA)).selectExpr(
        "page_id", "url", "length(text)"
    )
    assert sort_rows(result) == [
        (1, None, 0),
        (1, None, 0),
        (2, "::", 1),
        (2, "::", 499_999),
        (None, "//a", 0),
    ]
    assert texts(spark, []) == {}


def test_query_extracts_exact_article_text_from_sample_pages(spark, small_dir):
    expected = []
    for page_id, url, markup in queries.read(spark, small_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    result = queries.main_texts(spark, small_dir).collect()
    assert sort_rows(row[:4] for row in result) == sort_rows(expected)
    assert any(row.template_subtrees for row in result)

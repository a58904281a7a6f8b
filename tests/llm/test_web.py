"""Text extraction removes page boilerplate and site templates while preserving the full article.

All pages and URLs here are synthetic.
"""

import html
import re

import pytest

from deskhouse.llm import queries
from deskhouse.llm.web.blocks import read_page
from deskhouse.llm.web.templates import TemplateRemoval
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import generate_text, read_corpus_table, add_internal_name_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b&#233;&lt;p&gt;\n\t c</p>d<br>e", "a & bé<p> c d e"),
        ("<p>un<b>bro</b>k<script>x='</p>'</script>en<!-- <p>no --></p>", "unbroken"),
        ("<p><b>open<br><p>next</b></i></div> end", "open next end"),
        (
            "<title>t</title><style>p{}</style><header>h</header><nav>n</nav>a<footer>f",
            "a",
        ),
        (
            "x<article><header><h1>T</h1></header><p>a<aside>s</aside><p>b</article>y",
            "T a b",
        ),
        (
            '<div class="cookieNotice">c</div><div id="ad-top">d</div><p class="lead">a',
            "a",
        ),
        ('<article>a</article><div id="comments"><article>c</article></div>', "a"),
        (
            '<form><div class="sidebar-layout"><main>a<form>f</form></main></div></form>',
            "a",
        ),
        (
            '<div class="has-sidebar"><h1>T</h1><p>a<div class="sidebar">s</div></div>',
            "T a",
        ),
        (
            '<ul><li class="ad">d<li>a</ul><p hidden>h<p>b <span class="ad">d</span>c',
            "a b c",
        ),
        ('<pre><span class="comment"># note</span> x</pre>', "# note x"),
        ('<a class="ad" href="/"><div>d</div></a>a<a href="/"><div>b</div></a>', "a b"),
        ('a<span class="ad"><div>d</div></span>b<noscript><p>n</p></noscript>', "a b"),
        ("\ufeff<![odd[ x ]]>a &#" + "9" * 5000 + "; 1 < 2", "a � 1 < 2"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("", ""),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert " ".join(filter(None, read_page(markup).blocks)) == text


def test_extracts_article_text_from_sample_pages(spark, archives):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_corpus_table(archives["sf0.1"], "pages", width=3)
    expected = [
        (*page[:2], extract_article_text(page[2]), len(extract_article_text(page[2])))
        for page in pages
    ]
    assert_rows(queries.page_main_text(spark, archives["sf0.1"]), expected)


def test_removes_only_blocks_repeated_on_most_pages_of_a_host(spark, as_if_large):
    cases = []

    def add_case(url: str | None, markup: str | None, expected_text: str) -> None:
        cases.append((len(cases), url, markup, expected_text))

    header = "<div><p>Home</p><p>Shop now</p></div>"
    quote = generate_text(10, "quote")
    for i in range(600):
        page_text = generate_text(12, i) + f" {quote}" * (i % 3 == 0)
        body = "<div><p>" + page_text.replace(f" {quote}", f"<p>{quote}")
        url = f"https://WWW.shop.test:80/{i}" if i % 2 else f"http://shop.test?page={i}"
        add_case(
            url,
            f"{header}{body}</div><div><p>Visit us</p><p>{i}</p></div>",
            f"{page_text} {i}",
        )
    for i in range(6):
        post = generate_text(12, i)
        add_case(
            f"http://blog.test/{i}", f"<article><p>{post}<p>Tip me</article>", post
        )
        add_case(f"http://mirror.test/{i}", f"<p>{quote}<nav>{i}</nav>", quote)
        add_case(
            f"http://drafts.test/{i}",
            f"<article><p>{quote}<p>v{i}</article>",
            f"{quote} v{i}",
        )
        add_case(None, f"{header}<p>{i}", f"Home Shop now {i}")
    add_case("http://other.test/", f"{header}<p>alone", "Home Shop now alone")
    add_case("http://shop.test/bare", header, "")
    add_case("http://shop.test/null", None, "")
    add_case("::", "<p>word " * 50_000, " ".join(["word"] * 50_000))
    cases += [cases[0], (None, *cases[1][1:])]

    pages_df = add_internal_name_columns(
        table(spark, PAGE_SCHEMA, [case[:3] for case in cases])
    )
    assert_rows(
        TemplateRemoval().extract(pages_df), [(*case[:2], case[3]) for case in cases]
    )

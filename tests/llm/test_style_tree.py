"""Tests for main text extraction. All pages are synthetic."""

import re
from collections import Counter
from html import unescape

import pytest

from footfall.llm import plans
from footfall.llm.markup import PageOutline
from footfall.llm.style_tree import extract_main_text
from tests.llm.support import (
    collect_as_dict,
    generate_words,
    records,
    table,
    text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c<br>d\n\t e</p>f<p>g", ["a bc d e", "f", "g"]),
        ("&lt;g&gt; &amp;amp; &#233;", ["<g> &amp; é"]),
        (
            "<title>t</title><script>'</p>'</SCRIPT><style>p{}</style><!-- <p>x -->1 < 2",
            ["1 < 2"],
        ),
        (
            "<p title='a>b'>c</div></span><ul><li>d<li>e</ul><p>f <a href='",
            ["c", "d", "e", "f"],
        ),
        (
            "<nav>a</nav><header>b</header>c<form>d</form><aside>e</aside><footer>f",
            ["c"],
        ),
        (
            "<div class='topAd'>a</div><p id=cookie-notice>b<p>c<div id=comments><p>d</div>",
            ["c"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<svg><path/>f</svg><button>g</button>",
            ["ae"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>see <a href=b>b</a>",
            ["see b"],
        ),
        (
            "x<article><header><h1>a</h1></header><p>b<footer>c</footer></article>y",
            ["a", "b"],
        ),
        (
            "<form><div class='has-sidebar'><main>a</main><div class=sidebar>b</div></div>",
            ["a"],
        ),
        (
            "<article><h1>a</h1><article class=comment>b</article></article><article>c",
            ["a"],
        ),
        ("<div>" * 5000 + "deep" + "&#" + "9" * 5000 + ";", ["deep\ufffd"]),
    ],
    ids=range(12),
)
def test_markup_rules_keep_only_content_blocks(html, blocks):
    page = PageOutline("host", html)
    assert [
        block for leaf, block in page.blocks if not page.nodes[leaf].ruled_out
    ] == blocks


def test_entropy_removes_boilerplate_without_markup_hints(strained):
    def make_page(host, seed):
        article = [
            text(generate_words(10 * seed + n, 6 + 9 * n)) for n in range(2 + seed % 3)
        ]
        article.append("The end.")
        paragraphs = "".join(f"<p>{block}</p>" for block in article[1:])
        html = (
            f"<div class=a><div>{text(generate_words(9001, 12))}</div><div>Visitor {seed}</div></div>"
            f"<table><tr><td>{text(generate_words(9002, 60))}<td><div><h1>{article[0]}</h1></div>"
            f"<div>{paragraphs}<div class=b>Tell a friend</div></div></table><p>All rights reserved"
        )
        return (seed, f"http://{host}/{seed}", html), "\n\n".join(article)

    hosts = ["big.test"] * 40 + ["Pair.test", "pair.test", "lone.test"]
    rows, articles = zip(*(make_page(host, seed) for seed, host in enumerate(hosts)))
    actual = collect_as_dict(
        extract_main_text(table(strained, PAGE_SCHEMA, rows)), "page_id", "text"
    )
    assert articles[-1] in actual[42] and "Tell a friend" in actual.pop(42)
    assert actual == dict(enumerate(articles[:-1]))


def test_handles_edge_case_rows(spark):
    paragraphs = [text(generate_words(seed, 30)) for seed in range(5000)]
    duplicate_html = "<nav>menu</nav><article><p>the same</p></article>"
    cases = [
        ((1, "http://a.test/", None), ""),
        ((2, "http://a.test/", ""), ""),
        ((3, "http://a.test/", "<nav>only a menu</nav>"), ""),
        ((None, None, "plain"), "plain"),
        ((4, "http://b.test/", "<p>".join(paragraphs)), "\n\n".join(paragraphs)),
        *[((4, "http://c.test/", duplicate_html), "the same")] * 3,
    ]
    pages = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, [row for row, _ in cases])
    )
    actual = Counter(tuple(row.values()) for row in records(extract_main_text(pages)))
    assert actual == Counter((*row[:2], main_text) for row, main_text in cases)
    assert records(extract_main_text(pages.limit(0))) == []


def test_plan_extracts_complete_articles(spark, sample_dir):
    def extract_article(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_as_dict(
        plans.read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    rows = records(plans.extract_page_texts(spark, sample_dir))
    expected = {page_id: extract_article(html) for page_id, html in pages.items()}
    assert {row["page_id"]: row["text"] for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)

"""Tests for main-text extraction from HTML pages. All sites are fictional."""

import html
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from afterdesk.llm.html_blocks import cut_page
from afterdesk.llm.html_text import TemplateRules, extract_main_text
from afterdesk.llm.queries import page_texts
from afterdesk.llm.tables import read_corpus_table
from afterdesk.llm.urls import url_host, url_section
from tests.llm.corpus import (
    create_dataframe,
    to_sorted_tuples,
    prose,
    add_conflicting_columns,
)

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a &amp;lt; b&nbsp;&#x41;\n c</p><p> </p>", ["a &lt; b A c"]),
        ("<p><b>un<i>closed<br>line<p>next", ["unclosed line", "next"]),
        (
            "<script>x='</p><p>no'</script><!-- <p>no --><style>p{}</style>1 < 2",
            ["1 < 2"],
        ),
        (
            "<p title='a>b'>text<img alt=\"<p>\"></p></div></b>tail<a href='x",
            ["text", "tail"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            "<header>site</header><nav>menu</nav><p>text</p><footer>legal</footer>",
            ["text"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>News</a></div><p>see <a>it</a> now",
            ["see it now"],
        ),
        (
            "intro<ARTICLE><header><h1>title</h1></header><p><a>link</a></ARTICLE>",
            ["title", "link"],
        ),
        (
            "<main>a<div class='x ad-slot'>buy</div><form>mail</form><aside>more</aside>b",
            ["a", "b"],
        ),
        (
            "<article>text</article><div id=comments><article>first!</article></div>",
            ["text"],
        ),
        (
            "<form><div class='sidebar-left'><main>text</main>links</div></form>",
            ["text"],
        ),
        (
            "<div class='has-sidebar'>a<span hidden>b</span><i style='display: none'>c</i>",
            ["a"],
        ),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
        pytest.param("text" + "<a " * 100_000, ["text"], id="unfinished tags"),
    ],
)
def test_splits_page_into_text_blocks(markup, blocks):
    assert [text for text, _ in cut_page(markup.encode())["blocks"]] == blocks


def extract(spark, rows, **rule_kwargs):
    pages = add_conflicting_columns(create_dataframe(spark, SCHEMA, rows))
    return (
        extract_main_text(pages, TemplateRules(**rule_kwargs))
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_removes_boilerplate_by_frequency_alone(spark, max_broadcast):
    rows, expected = [], {}
    for i in range(60):
        # A third of the site's pages are duplicates of one article, and a tenth share a sentence.
        body = [prose(max(i, 19)), *(["A common saying."] if i >= 54 else [])]
        page = (
            f"<div><div>Welcome</div><div>to us</div></div><div class=k>Offer {i % 5}</div>"
            f"<div>{''.join(f'<p>{text}</p>' for text in body)}<p>Tell your friends</p></div>"
        )
        rows.append((i, f"https://{'A' if i % 2 else 'a'}.example/{i}", page))
        expected[i] = "\n".join(body)
    rows.append((60, "https://b.example/", rows[0][2]))
    expected[60] = f"Welcome\nto us\nOffer 0\n{expected[0]}\nTell your friends"
    assert dict(extract(spark, rows, max_broadcast=max_broadcast)) == expected


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row[0]: row[1:4] for row in page_texts(spark, sample_dir).collect()
    } == expected


def test_edge_case_pages(spark):
    paragraphs = [prose(i) for i in range(3_000)]
    rows = [(1, None, "<p>a"), (2, "no address", ""), (None, "http://a.example", None)]
    rows += [(4, "http://b.example/", "<p>same")] * 5 + [
        (5, "//c.example", "<p>".join(paragraphs))
    ]
    expected = [(1, "a"), (2, ""), (None, ""), (5, "\n".join(paragraphs))] + [
        (4, "same")
    ] * 5
    assert to_sorted_tuples(extract(spark, rows)) == to_sorted_tuples(expected)
    assert extract(spark, []) == []


def test_parses_url_host_and_section(spark):
    expected = {
        "https://me@WWW.a.example:80/en/1?x=/y/": ("www.a.example", "en"),
        "http://a.example/page#/b/": ("a.example", ""),
        "http://[::1]/a/": ("[::1]", "a"),
        "plain words": (None, ""),
    }
    urls = spark.range(1).select(F.explode(F.lit(list(expected))).alias("url"))
    rows = urls.select("url", url_host("url"), url_section("url")).collect()
    assert {row.url: row[1:] for row in rows} == expected

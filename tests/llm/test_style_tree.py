"""Tests for main text extraction on the stored pages and on synthetic sites."""

import html
import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.made_up import prose
from tillhouse.llm import queries
from tillhouse.llm.page_outline import Outline
from tillhouse.llm.style_tree import (
    extract_main_text,
    build_style_tree,
    extract_page_outlines,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# No semantic tags or class names; boilerplate can only be detected by comparing pages of the same site.
PLAIN_TEMPLATE = """<div>Welcome to our site, the home of many fine things</div><div class=k1><div class=k2><h1>{title}</h1>
<div class=k3><p>{first}<div class=k4>Tell your friends about us</div><p>{second}</div></div>
<div class=k5><a href=/a>{noise}</a></div></div><div>Terms and conditions apply to everything here</div>"""

# All text varies between pages; only the markup distinguishes the article from boilerplate.
SEMANTIC_TEMPLATE = """<body class="has-sidebar"><form><div class="page with-sidebar"><header><h1>{noise}</h1></header>
<div id=cookieNotice>{noise}</div><main><article class="tag-social"><header><h1>{title}</h1></header><p>{first}
<span class="ad"><span>{noise}</span> {noise}</span></p><form><label>{noise}</label></form><p hidden>{noise}</p>
<ul><li>{second}</ul><section id="comments-12"><article>{noise}</article></section></article><div>{noise}</div></main>
<aside>{noise}</aside><footer>{noise}</footer></div></form>"""

_POST_TEMPLATE = "<div class=q><span>Ana, 3 May</span><p>{noise} {noise}</p></div>"

# Layouts where the article is neither marked as such nor the longest text, or could be mistaken for boilerplate.
MISLEADING_TEMPLATES = {
    "long thread": f"<div><div><h1>{{title}}</h1><p>{{first}}<p>{{second}}</div><div>{_POST_TEMPLATE * 6}</div></div>",
    "thread inside": f"<article><h1>{{title}}</h1><p>{{first}}<p>{{second}}</p>{_POST_TEMPLATE * 2}</article>",
    "captioned": "<div><h1>{title}</h1><p>{first}<p>{second}<div><h3>1 Comment</h3><p>{noise} {noise}</div></div>",
    "one form": "<title>{title} | Site</title><form><div class=no-sidebar><h2>{title}</h2>{first}<br>{second}</form>",
    "own header": "<div class=post><header><h1><a href=/>{title}</a></h1></header><div>{first}<p>{second}</div></div>",
    "long list": "<div><a href=/>{noise}</a></div><div><p>{title}<ul><li>{first}</ul><p>{second}</div>",
    "sections": "<div><div><h2>{title}</h2><p>{first}</div><div><p>{second}</div><div class=side>{noise}</div></div>",
    "teasers": "<article><h1>{title}</h1>{first} {second}</article>"
    + "<article>{noise} {noise}</article>" * 4,
    "generated names": "<div class=c4e1><h1>{title}</h1><div class=7ad3f>{first}<p>{second}</div></div>",
    "table": "<table><tr><td><a href=/>{noise}</a><td><h1>{title}</h1>{first}<br>{second}<tr><td>(c) Site</table>",
}


def make_site(template, host, n_pages):
    """Generate the pages of a site and the expected main text of each."""
    pages, expected = [], []
    for page_id in range(n_pages):
        title, first, second, noise = (
            prose(4 * page_id + n, size) for n, size in enumerate((4, 60, 30, 25))
        )
        page = template.format(title=title, first=first, second=second, noise=noise)
        pages.append((page_id, f"https://{host}/{page_id}", page))
        expected.append((pages[-1][1], " ".join(f"{title} {first} {second}".split())))
    return pages, expected


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</B>\n c<br>d<p>e", ["ab c", "d", "e"]),
        (
            "<title>t</title><script>var s='</p><p>';</SCRIPT><style>p{}</style><!-- <p>x --><p>y",
            ["y"],
        ),
        (
            "<p title='a > b' class=\"c>d\">1 < 2 &amp;amp; &lt;b&gt; &eacute;&#x1F600;&nbsp;z",
            ["1 < 2 &amp; <b> é😀 z"],
        ),
        ("</div>a<table><tr><td>b<td>c<tr><td>d</table>e<p", ["a", "b", "c", "d", "e"]),
        ("<b>a<div>b</b>c</div><!-- never closed <p>x", ["a", "bc"]),
        ("<div>" * 20_000 + "deep&#" + "9" * 5000 + ";" + "<a " * 20_000, ["deep�"]),
    ],
    ids=range(6),
)
def test_parses_html_leniently(page, blocks):
    assert [block.text for block in Outline(None, page).blocks] == blocks


def test_entropy_removes_site_template_without_hints(spark):
    pages, expected = make_site(PLAIN_TEMPLATE, "bare.example", 12)
    assert_same_rows(
        extract_main_text(
            spark.createDataFrame(pages, PAGES_SCHEMA), use_hints=False
        ).select("url", "text"),
        expected,
    )
    assert (
        "Tell your friends"
        in extract_main_text(spark.createDataFrame(pages[:1], PAGES_SCHEMA))
        .first()
        .text
    )


@pytest.mark.parametrize("n_pages", [1, 6])
def test_removes_marked_boilerplate_even_when_text_varies(spark, n_pages):
    pages, expected = make_site(SEMANTIC_TEMPLATE, "marked.example", n_pages)
    assert_same_rows(
        extract_main_text(spark.createDataFrame(pages, PAGES_SCHEMA)).select(
            "url", "text"
        ),
        expected,
    )


def test_handles_misleading_layouts_in_single_and_multi_page_sites(spark):
    sites = [
        make_site(template, f"{name}{size}.example", size)
        for name, template in MISLEADING_TEMPLATES.items()
        for size in (1, 5)
    ]
    pages = spark.createDataFrame(
        [page for site_pages, _ in sites for page in site_pages], PAGES_SCHEMA
    )
    assert_same_rows(
        extract_main_text(pages).select("url", "text"),
        [row for _, expected in sites for row in expected],
    )


def test_removes_plain_paragraph_only_if_repeated_on_nearly_all_pages(spark):
    template = (
        "<article><h1>{title}</h1><p>{first}<p>Follow us for more<p>{second}</article>"
    )
    pages, expected = make_site(template, "every.example", 10)
    assert_same_rows(
        extract_main_text(spark.createDataFrame(pages, PAGES_SCHEMA)).select(
            "url", "text"
        ),
        expected,
    )
    stripped_pages = [
        (page_id, url, page.replace("Follow us for more", ""))
        for page_id, url, page in pages[:2]
    ]
    extracted = extract_main_text(
        spark.createDataFrame(stripped_pages + pages[2:], PAGES_SCHEMA)
    )
    assert extracted.filter("text like '%Follow%'").count() == 8


def test_preserves_article_table_cells_repeated_on_every_page(spark):
    template = "<article><h1>{title}</h1>{first}<table><tr><th>Note<th>Unit<tr><td>{second}<td>kg</table></article>"
    pages = spark.createDataFrame(
        make_site(template, "tables.example", 10)[0], PAGES_SCHEMA
    )
    assert extract_main_text(pages).filter("text like '% Note Unit % kg'").count() == 10


def test_importance_is_one_minus_entropy_over_pages(spark):
    pages = [
        (
            n,
            f"//a.example/{n}",
            f"<div>same</div><div>kind{n % 2}!</div><div>own page {n}</div>",
        )
        for n in range(4)
    ]
    tree = build_style_tree(
        extract_page_outlines(spark.createDataFrame(pages, PAGES_SCHEMA))
    )
    assert_same_rows(
        tree.filter("chars > 0").select("chars", "content"),
        [(4.0, 0.4), (6.0, 0.7), (10.0, 1.0)],
    )


def test_query_extracts_article_text(spark, medium_dir, stored):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in stored("pages", "page_id", "url", "html")
    ]
    assert_same_rows(queries.html_extraction(spark, medium_dir), expected)


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    long_text = " ".join(prose(1, 80_000).split())
    rows = [
        (1, "https://a.example/", None, ""),
        (2, None, "", ""),
        (3, None, "plain text", "plain text"),
        (None, "no url", f"<p>{long_text}", long_text),
        (
            5,
            "https://b.example/",
            "<nav>menu</nav><article></article><footer>end</footer>",
            "",
        ),
        *[
            (
                6,
                "https://c.example/",
                "<div><p>one page, three times</div>",
                "one page, three times",
            )
        ]
        * 3,
    ]
    pages = spark.createDataFrame(rows, f"{PAGES_SCHEMA}, wanted string").withColumns(
        {"text": F.lit(1), "layout": F.lit(2)}
    )
    assert_same_rows(
        extract_main_text(pages).select("page_id", "text", "layout"),
        pages.select("page_id", "wanted", "layout"),
    )
    assert extract_main_text(pages.limit(0)).isEmpty()

import html
import random
import re
from itertools import combinations

import pytest

from gleanery.llm import html_extraction, queries
from gleanery.llm.html_blocks import extract_text_blocks
from gleanery.llm.html_extraction import main_text
from gleanery.llm.min_cut import source_side
from tests.llm.samples import collect_sorted_by_id, generate_text, read_table_rows

# All pages in this module are synthetic.
FIRST, SECOND, CHATTER = (f"{generate_text(seed, 40)}." for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Yes<p>{SECOND}"
ARTICLE_TEXT = f"Title {FIRST} Yes {SECOND}"


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_finds_minimum_cost_labelling(seed):
    rng, nodes = random.Random(seed), range(8)
    node_scores = [rng.randint(-9, 9) for _ in nodes]
    edges = [(*rng.sample(nodes, 2), rng.randint(0, 6)) for _ in range(12)]

    def cost(subset):
        cut_weight = sum(
            weight for a, b, weight in edges if (a in subset) != (b in subset)
        )
        return cut_weight - sum(node_scores[node] for node in subset)

    subsets = (
        list(subset) for size in range(9) for subset in combinations(nodes, size)
    )
    assert source_side(node_scores, edges) == min(subsets, key=cost)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a<B>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        ("<div>a<p>b</p>c</div></span></div>d", ["a", "b", "c", "d"]),
        (
            "<p title='a>b'>x &lt;b&gt; &amp;amp; &#233;&nbsp; 1 < 2",
            ["x <b> &amp; é 1 < 2"],
        ),
        ("<p>a<script>x='</p><p>no'</script><!-- <p>no -->b<style>p{}</style>", ["ab"]),
        ("<title>no</title><p hidden>no<p style='display: none'>no<p>yes", ["yes"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><select><option>no</select>",
            ["a", "b", "c"],
        ),
        ("<p>cut<a href='x", ["cut"]),
        ("<p>cut</", ["cut"]),
        ("<p>cut<script>never closed", ["cut"]),
    ],
)
def test_extracts_text_blocks(markup, blocks):
    assert [block.text for block in extract_text_blocks(markup)] == blocks


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><p>{CHATTER}",
        f"<main>{ARTICLE_HTML}<section id='comments'><article><p>{CHATTER}</article></section></main>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>{CHATTER}</div><form><p>{CHATTER}</form></article>",
        f"<div class='cookieNotice'><p>{CHATTER}</div><div class='post'>{ARTICLE_HTML}</div>",
        f"<body class='has-sidebar'><div>{ARTICLE_HTML}</div><aside><article>{CHATTER}</article></aside>",
        f"<form>{MENU_HTML}<div>{ARTICLE_HTML}</div><footer>{CHATTER}</footer></form>",
        f"<article><header><h1>Title</h1>By someone</header><p>{FIRST}<p>Yes<p>{SECOND}</article>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<div>&copy; All rights kept.</div></div>",
        f"<main>{MENU_HTML}<h1>Title</h1><article><p>{FIRST}<p>Yes<p>{SECOND}</article>{MENU_HTML}</main>",
        f"<main><h1>Title</h1><div class='with-sidebar'><p>{FIRST}<p>Yes<p>{SECOND}</div></main>",
    ],
    ids=range(10),
)
def test_extracts_main_text_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_misleading_class_name_does_not_drop_article():
    assert ARTICLE_TEXT in main_text(
        f"<div class='post'>Code 1234</div><div>{ARTICLE_HTML}</div>"
    )


def test_ambiguous_block_is_classified_by_its_neighbours():
    ambiguous = "<div>See also these</div>"
    assert "See also" in main_text(
        f"<div><p>{FIRST}</p>{ambiguous}<p>{SECOND}</p></div>"
    )
    assert "See also" not in main_text(
        f"<div>{MENU_HTML}{ambiguous}{MENU_HTML}</div><div>{ARTICLE_HTML}</div>"
    )


def test_classifier_learns_from_semantic_markup(spark):
    page = f"<nav><h2>Menu</h2><h2>More</h2></nav><article><div>{FIRST}</div></article>"
    weights = html_extraction.train_classifier(
        spark.createDataFrame([(page,)], "html string")
    )
    assert weights["is_heading"] < html_extraction.PRIOR_WEIGHTS["is_heading"]
    assert weights["log_words"] > html_extraction.PRIOR_WEIGHTS["log_words"]


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<", ""),
        (f"<nav>{MENU_HTML}", ""),
        ("bare", "bare"),
    ] * 2
    cases.append(("<article>" + "<p><b>Line." * 30_000, " ".join(["Line."] * 30_000)))
    cases.append(("<div>" * 50_000 + FIRST, FIRST))
    rows = [(n, page, 0) for n, (page, _) in enumerate(cases)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.train_classifier(pages)
    )
    assert collect_sorted_by_id(extracted, "text") == [text for _, text in cases]


def test_full_crawl_matches_reference_article_text(spark, corpus_dir):
    def extract_article_text(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub(r"<[^>]*(>|$)", " ", inner_html)).split())

    expected = [
        (row["url"], extract_article_text(row["html"]))
        for row in read_table_rows(corpus_dir, "pages")
    ]
    actual = collect_sorted_by_id(
        queries.page_main_texts(spark, corpus_dir), "url", "text", "n_chars"
    )
    assert actual == [(url, text, len(text)) for url, text in expected]

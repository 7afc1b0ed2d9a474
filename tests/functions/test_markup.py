import html
from datetime import date

from pyspark.sql import functions as F

from gleanery.functions import markup
from tests.helpers import assert_column_mapping


def hrefs(page):
    anchors = markup.elements(page, "a")
    return F.transform(
        anchors, lambda anchor: markup.get_attribute(anchor["attributes"], "href")
    )


def test_decode_entities_matches_html_unescape(spark):
    texts = [
        *(
            "a&amp;lt;b",
            "&amp",
            "&eacute;&Eacute;&euro;&apos;",
            "&#233;&#xE9;&#X1f600;",
            "&#233x",
        ),
        *("&", "&&amp;", "&;", "&#;", "&nope;", "&#0;", "&#xD800;", "&#x110000;"),
        *("&#" + "9" * 30, "&#x" + "F" * 30),
        *(
            "a&lowbar;v2&period;csv &AMP;",
            "&#150;&#x80;&#129;",
            "&colon;&comma;&fjlig;&Afr;&GT",
        ),
    ]
    assert_column_mapping(
        spark, markup.decode_entities, {text: html.unescape(text) for text in texts}
    )


def test_decode_entities_preserves_query_parameters(spark):
    assert_column_mapping(
        spark, markup.decode_entities, {"?a=1&copy=2&region=3": "?a=1&copy=2&region=3"}
    )


def test_extracts_hrefs_regardless_of_case_and_quoting(spark):
    cases = {
        "<A HREF='a'><a href=b/c><a\nhref = \"d e\"><a name=x>": [
            "a",
            "b/c",
            "d e",
            None,
        ],
        "<a title='href=no >' data-href=no href=yes href=no>": ["yes"],
        "<abbr href=no><img alt='<a href=no>'><a href=yes>": ["yes"],
        "<!--<a href=no>--><SCRIPT>'<a href=no>'</script><a href=yes><!--<a href=no>": [
            "yes"
        ],
        "<p title='<!--'>1 < 2<a href=yes><a href=cut": ["yes"],
        "": [],
    }
    assert_column_mapping(spark, hrefs, cases)


def test_long_pages_do_not_overflow_the_stack(spark):
    page = "<p>text</p>" * 50_000 + "<a href=x>" + "<b>text</b>" * 50_000
    assert_column_mapping(spark, hrefs, {page: ["x"]})
    assert_column_mapping(spark, lambda body: markup.has_table(body, 0), {page: False})


def test_extract_select_options_uses_first_matching_id(spark):
    page = (
        "<select id=dates2><option>no</select>"
        "<select ID='dates'><optgroup><option> a &amp;\nb<option></option>x<option><b>c</b>"
        "<!-- <option>no --></optgroup></select><select id=dates><option>no</select>"
    )
    cases = {page: ["a & b", None, "c"], "<p>": None}
    assert_column_mapping(
        spark, lambda body: markup.extract_select_options(body, "dates"), cases
    )


def test_page_date_uses_first_time_element(spark):
    cases = {
        '<time class="Top" datetime="2019-02-08T07:25">Today': date(2019, 2, 8),
        '<time>now</time><time datetime="2019-02-08">': None,
        '<!-- <time datetime="2019-02-08"> -->': None,
    }
    assert_column_mapping(spark, markup.page_date, cases)


def test_has_table_counts_start_tags_outside_comments(spark):
    cases = {"<table><TABLE a=1>": True, "<table><!--<table>--><tablet>": False}
    assert_column_mapping(spark, lambda page: markup.has_table(page, 1), cases)

import pytest
from pyspark.sql import functions as F

from gleanery.functions import strings, urls
from gleanery.functions.columns import lookup
from tests.helpers import assert_column_mapping


def test_trim_strips_unicode_whitespace(spark):
    cases = {"\xa0\t a \n b\N{EM SPACE}\r\n": "a \n b", " ": "", "a": "a", None: None}
    assert_column_mapping(spark, strings.trim, cases)


def test_trim_handles_long_strings(spark):
    text = "a" + " " * 1_000_000 + "b"
    assert_column_mapping(spark, strings.trim, {f" {text}" + " " * 1_000_000: text})


def test_squeeze_normalizes_whitespace(spark):
    assert_column_mapping(spark, strings.squeeze, {" a\xa0\n b ": "a b", "\xa0": None})


def test_strip_symbols(spark):
    assert_column_mapping(
        spark, strings.strip_symbols, {"-$9.28*": "-9.28", "Gas *": "Gas", "$ *": None}
    )


def test_between_delimiters_locates_delimiters_independently(spark):
    cases = {"a (b) (c)": "b", "a)b(c)": "", "a(b": "", "a((b)": "(b", None: ""}
    assert_column_mapping(
        spark, lambda text: strings.between_delimiters(text, "(", ")"), cases
    )


def test_split_measure_unit(spark):
    cases = {
        "Coking (Mb/d)": ["Coking", "Mb/d"],
        "Sediment ( ppmw ) (dry)": ["Sediment", "ppmw"],
        "Remarks": [None, None],
        "a) b (c)": [None, None],
    }
    assert_column_mapping(
        spark, lambda header: F.array(*strings.split_measure_unit(header)), cases
    )


def test_unit_from_header(spark):
    assert_column_mapping(
        spark, strings.unit_from_header, {"Units: ¢/L ": "¢/L", "m³": "m³", None: None}
    )


def test_render_template_preserves_percent_signs_and_nulls(spark):
    def render_path(year):
        return strings.render_template("a%20b/{year}_{year}", year=year)

    assert_column_mapping(
        spark, render_path, {2019: "a%20b/2019_2019", None: None}, "int"
    )


def test_decode_text_replaces_invalid_bytes_like_python(spark):
    # The malformed byte sequences are synthetic.
    payloads = [b"caf\xc3\xa9", b"\xe9t\xc3", b"\xed\xa0\x80", b"\xf0\x9f\x98", b""]
    cases = {payload: payload.decode(errors="replace") for payload in payloads}
    assert_column_mapping(spark, strings.decode_text, cases, "binary")


def test_lookup_returns_default_for_unknown_and_null_keys(spark):
    assert_column_mapping(
        spark, lambda key: lookup(key, {"CITY": 2}, 6), {"CITY": 2, "city": 6, None: 6}
    )


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        (urls.origin, "https://A.example:8080"),
        (urls.host, "a.example:8080"),
        (urls.after_origin, "/x y/?q=a?b/c/"),
        (urls.query_string, "q=a?b/c/"),
        (urls.file_name, ""),
        (urls.last_segment, "c"),
    ],
)
def test_extracts_components_from_malformed_url(spark, part, expected):
    assert_column_mapping(
        spark, part, {"https://A.example:8080/x y/?q=a?b/c/": expected, None: None}
    )


def test_only_root_relative_links_are_made_absolute(spark):
    cases = {
        "/a": "https://h.example/a",
        "a": "a",
        "http://b.example/": "http://b.example/",
    }
    assert_column_mapping(
        spark,
        lambda href: urls.to_absolute_url(href, F.lit("https://h.example?p=1")),
        cases,
    )

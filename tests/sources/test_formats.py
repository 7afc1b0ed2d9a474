"""Tests for the raw file format parsers. All documents, including malformed ones, are synthetic."""

import csv
import io
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanery.sources.csv_text import csv_failure_reason, csv_grid
from gleanery.sources.html_tables import extract_html_table, html_tables
from gleanery.sources.json_text import extract_json_array, parse_json_records
from gleanery.sources.pdf import simple_pdf_text
from tests.builders import html, pdf, workbook
from tests.helpers import assert_column_mapping, text_strategy


def test_rowspan_and_colspan_cells_are_expanded(spark):
    page = (
        "<table><tr><th rowspan=2>a<th COLSPAN='2'>b<th rowspan=9>c"
        "<tr><td>d<tr><td colspan=0>e<td data-colspan=3 colspan=x>f</table>"
    )
    grid = [["a", "b", "b", "c"], ["a", "d", None, "c"], ["e", "f", None, "c"]]
    assert_column_mapping(spark, html_tables, {page: [grid]})


def test_nested_tables_are_ordered_by_start_tag(spark):
    page = "<table><tr><td>a <table><tr><td>b</table> c<td>d</table><table></table>"
    assert_column_mapping(spark, html_tables, {page: [[["a b c", "d"]], [["b"]], []]})


def test_html_parser_handles_malformed_and_hidden_markup(spark):
    cases = {
        "<TABLE><caption>no</caption><TD title='a>b'>x<TR><TD>1 < 2<td": [
            ["x"],
            ["1 < 2"],
        ],
        "<table><tr><td> a&nbsp;<b>&lt;b&gt;</b><!--<td>--></td>no<td>&#160;": [
            ["a <b>", None]
        ],
        "<script>'<table>'</script><!--<table>--><a title='<table>'>": None,
        None: None,
    }
    assert_column_mapping(spark, lambda page: extract_html_table(page, 0), cases)


def test_html_parser_tolerates_invalid_bytes_and_oversized_entities(spark):
    oversized_entity = "&#" + "9" * 5000
    page = b"<table><td>\xe9<td>" + oversized_entity.encode()
    assert_column_mapping(
        spark,
        html_tables,
        {page: [[["\N{REPLACEMENT CHARACTER}", oversized_entity]]]},
        "binary",
    )


CELLS = st.none() | text_strategy("a", "<td>", "&amp;", '"', "é").filter(bool)
ROWS = st.lists(CELLS, max_size=4).map(lambda cells: [*cells, "end"])


FIELDS = text_strategy("a", " ", ",", '"', "\n", "\r\n", "\\").map(
    lambda text: text or None
)


@given(
    st.lists(
        st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=4), min_size=20
    )
)
def test_csv_records_round_trip(spark, files):
    def to_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(records)
        return buffer.getvalue()

    assert_column_mapping(
        spark, csv_grid, {to_csv(records): records for records in files}
    )


def test_malformed_csv(spark):
    long_field = 'x"\n' * 100_000
    cases = {
        '\N{BOM}a,5" pipe\n\n"b"c, "d"': [["a", '5" pipe'], ["bc", ' "d"']],
        'a,"never\nclosed': [["a", "never\nclosed"]],
        '"' + long_field.replace('"', '""') + '"': [[long_field]],
    }
    assert_column_mapping(spark, csv_grid, cases)


def test_csv_failure_reasons(spark):
    cases = {
        "\r\n": "empty_file",
        "a,b\n1,2,": "long_record",
        "a,b\n1": None,
        "a,b": None,
    }
    assert_column_mapping(spark, lambda text: csv_failure_reason(csv_grid(text)), cases)


def test_extract_json_array_requires_single_valid_object_with_array_field(spark):
    invalid = [
        '{"a":[1]',
        '{"a":[1]}}',
        '{"a":[1]}{}',
        '{"a":[1],"b":[}',
        '[{"a":[1]}]',
        '{"a":1}',
    ]
    invalid += [
        '{"a":[{}]},"x":1',
        '{"a":[1]},{}',
        '{"a":[1]}]}',
        '{"a":[1]}],"x":[1',
        "",
    ]
    cases = {'{"b":{},"a":[1,null,{}]}': 3, '{"a":[]}': 0, **dict.fromkeys(invalid)}
    assert_column_mapping(
        spark, lambda body: F.array_size(extract_json_array(body, "a")), cases
    )


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    responses_df = spark.createDataFrame(
        [('{"a":[{"n":"x","s":"kept"},{"n":2}]}',)], "body string"
    )
    (parsed,) = parse_json_records(responses_df, "a", "n int, s string").collect()
    assert parsed == ([(None, "kept"), (2, None)], None)


def test_non_object_json_elements_parse_as_null(spark):
    body = r'{"a":["{\"n\":1}",{"n":2,"s":"{\"n\":3}"},[{"n":4}]]}'
    parsed = parse_json_records(
        spark.createDataFrame([(body,)], ["body"]), "a", "n int, s string"
    ).first()
    assert [record and record.n for record in parsed.records] == [None, 2, None]
    assert parsed.records[1].s == '{"n":3}'


def test_simple_pdf_text():
    content_stream = (
        rb"BT (One \(1\) caf\351) Tj T* [(T) -20 (wo (2))] TJ 0 -14 Td (ET) Tj ET"
    )
    expected = "One (1) café\nTwo (2)\nET"
    assert simple_pdf_text(pdf(content_stream)) == expected
    assert (
        simple_pdf_text(pdf(zlib.compress(content_stream), b"/Filter/FlateDecode"))
        == expected
    )


@pytest.mark.parametrize(
    "document", [b"<html>", pdf(b"BT (a) Tj ET")[:-4], pdf(b"<0041> Tj")]
)
def test_simple_pdf_text_rejects_unsupported_documents(document):
    with pytest.raises(ValueError):
        simple_pdf_text(document)

import pytest

from gleanery.operators import grids
from tests.helpers import assert_same_rows, get_executed_plan

GRID = [
    ["Title"],
    ["City", "Jan", "Average", "Feb", "Jan"],
    ["A", "1", "9", None, "2", "beyond"],
    ["City", None, None, "Feb"],
    [],
    [None, "3"],
    ["Total", "4"],
]


@pytest.fixture
def report(spark):
    return grids.split_header(
        spark.createDataFrame([(GRID,)], "grid array<array<string>>"), at=1
    )


def test_header_is_padded_to_widest_row(report):
    assert report.first() == ([*GRID[1], None], GRID[2:])


def test_drop_marker_rows_keeps_unlabeled_rows(report):
    cleaned_df = grids.drop_marker_rows(
        report, lambda label: label.isin("City", "Total")
    )
    assert cleaned_df.first().rows == [GRID[2], [], [None, "3"]]


def test_drop_empty_columns_ignores_values_in_dropped_rows(report):
    cleaned_df = grids.drop_empty_columns(grids.drop_repeated_headers(report))
    assert cleaned_df.first().header == ["City", "Jan", "Average", "Jan", None]
    assert grids.drop_empty_columns(report).first() == report.first()


def test_select_by_header_uses_first_matching_column(report):
    selected_df = grids.select_by_header(report, january="Jan", march="Mar").select(
        "january", "march"
    )
    assert_same_rows(
        selected_df, [(text, None) for text in ("1", None, None, "3", "4")]
    )


def test_unpivot_returns_one_row_per_value_cell(report):
    assert grids.unpivot(report).count() == 5 * 5
    assert grids.unpivot(grids.drop_blank_rows(report)).count() == 4 * 5


def test_cleaning_and_unpivoting_do_not_shuffle(report):
    cleaned_df = grids.drop_columns(
        grids.drop_repeated_headers(report), ["Average", "Jan"]
    )
    cells_df = grids.unpivot(grids.drop_empty_columns(cleaned_df), complete_only=True)
    assert "Exchange" not in get_executed_plan(cells_df)
    assert_same_rows(
        cells_df.select("row_key", "header", "cell_text"), [("A", None, "beyond")]
    )

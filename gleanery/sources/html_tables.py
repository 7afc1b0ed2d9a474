"""Parse HTML tables into grids: arrays of rows, each an array of cell strings.

Nested tables and spans require a stack, so this step runs in Python on Arrow batches of pages.
Headers, junk rows, reshaping and type casting are handled by `gleanery.operators.grids`.
"""

import re
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName
from gleanery.functions.markup import ATTRIBUTES, HIDDEN, OTHER_MARKUP
from gleanery.functions.strings import decode_text
from gleanery.operators.rows import compute_once
from gleanery.sources.grid_type import GRID_TYPE, Grid, build_grid
from gleanery.sources.per_document import map_documents
from gleanery.workspace import repartition_small_input

TAG_PATTERN = re.compile(
    rf"(?is){HIDDEN}|<(/?[a-z][^\s/>]*+)({ATTRIBUTES})>|{OTHER_MARKUP}"
)
SPAN_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(col|row)span\s*=\s*["']?\s*0*([1-9][0-9]{0,8})"""
)
TABLE_STRUCTURE_TAGS = frozenset(
    slash + name
    for name in ("table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th")
    for slash in ("", "/")
)
# The HTML standard clamps colspan to this value.
MAX_SPAN = 1000


def _clean_cell_text(raw_text: str) -> str | None:
    try:
        text = unescape(raw_text)
    except ValueError:  # Raised for a numeric entity with thousands of digits.
        text = raw_text
    return " ".join(text.split()) or None


class _RawTable:
    """A table's rows before span expansion, holding each cell's attributes and text fragments."""

    def __init__(self):
        self.rows: list[list[tuple[str, list[str]]]] = []
        self.row: list | None = None
        self.pieces: list[str] = []

    def take(self, tag: str, attributes: str) -> None:
        """Handle a structural tag. Any such tag closes the open cell, so end tags are optional."""
        self.pieces = []
        if tag in ("td", "th"):
            if self.row is None:
                self.take("tr", "")
            self.row.append((attributes, self.pieces))
        elif tag == "tr":
            self.row = []
            self.rows.append(self.row)
        elif tag not in ("/td", "/th"):
            self.row = None

    def grid(self) -> Grid:
        """Build the grid, repeating each cell across its rowspan and colspan."""
        expanded_rows: list[dict[int, str | None]] = [{} for _ in self.rows]
        for row_index, (cells, row) in enumerate(zip(self.rows, expanded_rows)):
            col_index = 0
            for attributes, fragments in cells:
                while col_index in row:
                    col_index += 1
                text = row[col_index] = _clean_cell_text("".join(fragments))
                if attributes and "span" in attributes.lower():
                    spans = {
                        axis.lower(): int(n)
                        for axis, n in reversed(SPAN_PATTERN.findall(attributes))
                    }
                    columns = range(
                        col_index, col_index + min(spans.get("col", 1), MAX_SPAN)
                    )
                    for spanned_row in expanded_rows[
                        row_index : row_index + spans.get("row", 1)
                    ]:
                        spanned_row.update(dict.fromkeys(columns, text))
        return build_grid(expanded_rows)


def _scan(page: str | None) -> list[_RawTable]:
    """Parse the page's tables and return them in start tag order."""
    parts = TAG_PATTERN.split(page or "")
    tables, open_tables = [], []
    for name, attributes, text in zip(parts[1::3], parts[2::3], parts[3::3]):
        tag = name and name.lower()
        if tag == "table":
            tables.append(_RawTable())
            open_tables.append(tables[-1])
        elif open_tables and tag in TABLE_STRUCTURE_TAGS:
            open_tables[-1].take(tag, attributes)
            if tag == "/table":
                open_tables.pop()
        if text:
            for table in open_tables:
                table.pieces.append(text)
    return tables


def html_tables(page: ColumnOrName) -> Column:
    """Extract all tables from a page (text or UTF-8 bytes) as an array of grids."""

    def parse_tables(html: str | None) -> list[Grid]:
        return [table.grid() for table in _scan(html)]

    return map_documents(parse_tables, decode_text(page), f"array<{GRID_TYPE}>")


def extract_html_table(page: ColumnOrName, table_index: int) -> Column:
    """Return the grid at `table_index` (zero-based, in start tag order), or null if missing."""

    def parse_table(html: str | None) -> Grid | None:
        tables = _scan(html)
        return tables[table_index].grid() if table_index < len(tables) else None

    return map_documents(parse_table, decode_text(page), GRID_TYPE)


def parse_html_pages(pages_df: DataFrame, table_index: int) -> DataFrame:
    """Replace `body` with one table's `grid`, setting `reason` to `no_table` if it is missing."""
    parsed_df = compute_once(
        repartition_small_input(pages_df), grid=extract_html_table("body", table_index)
    )
    return parsed_df.withColumn(
        "reason", F.when(F.col("grid").isNull(), "no_table")
    ).drop("body")

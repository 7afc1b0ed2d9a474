"""Builders for small test documents and data directories. All test content is synthetic."""

import io
import zipfile
from datetime import date, datetime
from html import escape
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gleanery.sources.tables import FETCH_SCHEMA, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
DATE_STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'


def html(*grids):
    """Build an HTML page with one table per grid."""

    def render_row(cells):
        return (
            "<tr>"
            + "".join(f"<td>{escape(cell or '')}</td>" for cell in cells)
            + "</tr>"
        )

    return "".join(f"<table>{''.join(map(render_row, grid))}</table>" for grid in grids)


def make_dropdown(element_id, *labels):
    return f"<select id='{element_id}'>{''.join(f'<option>{label}' for label in labels)}</select>"


def make_links(*hrefs):
    return "".join(f'<a href="{href}">link</a>' for href in hrefs)


def make_raw_workbook(sheets, strings="", styles=DATE_STYLES, settings=""):
    """Build an XLSX workbook from each sheet's raw row XML."""
    sheet_ids = range(len(sheets))
    sheet_tags = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for n, name in zip(sheet_ids, sheets)
    )
    relationships = "".join(
        f'<Relationship Id="s{n}" Target="worksheets/{n}.xml"/>' for n in sheet_ids
    )
    parts = {
        "workbook.xml": (
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{settings}'
            f"<sheets>{sheet_tags}</sheets></workbook>"
        ),
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{strings}</sst>",
        "styles.xml": f"<styleSheet {SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    for n, rows in zip(sheet_ids, sheets.values()):
        sheet = (
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
        parts[f"worksheets/{n}.xml"] = sheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(f"xl/{name}"), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook(**grids):
    """Build an XLSX workbook with one sheet per grid of strings, numbers and dates."""

    def render_cell(row_no, col_no, value):
        address = f"{'A' * (col_no // 26)}{chr(ord('A') + col_no % 26)}{row_no + 1}"
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_rows(grid):
        cells = (
            "".join(render_cell(r, c, v) for c, v in enumerate(row))
            for r, row in enumerate(grid)
        )
        return "".join(f"<row>{row}</row>" for row in cells if row)

    return make_raw_workbook({name: render_rows(grid) for name, grid in grids.items()})


def pdf(content_stream, stream_dict=b""):
    return (
        b"%PDF-1.4\n4 0 obj\n<<"
        + stream_dict
        + b">>\nstream\n"
        + content_stream
        + b"\nendstream\n%%EOF"
    )


def make_arrow_table(name, rows):
    """Build an Arrow table with the named schema, defaulting missing fetch IDs and metadata."""
    if SCHEMAS[name].startswith(FETCH_SCHEMA):
        defaults = {
            "site_id": 1,
            "fetched_at": datetime(2019, 3, 1),
            "http_status": 200,
        }
        rows = [
            {**defaults, "fetch_id": n, "url": f"https://one.example/{n}", **row}
            for n, row in zip(count(1), rows)
        ]
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({c: ARROW_TYPES[dtype] for c, dtype in columns})
    )


def make_dataframe(spark, name, *rows):
    return spark.createDataFrame(make_arrow_table(name, list(rows)), SCHEMAS[name])


def write_data_dir(path, **tables):
    """Write every declared table as Parquet under `path`; omitted tables are written empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{path}/{name}.parquet"
        )
    return str(path)

"""Helpers to load tables as lists of rows and parse documents with the standard library."""

import csv
import io
import json
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from types import SimpleNamespace
from xml.dom import minidom

import pyarrow.parquet as pq

TODAY = date(2019, 6, 15)
LAST_RUN = date(2019, 4, 1)
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


@cache
def table(folder, name):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [
        SimpleNamespace(
            **{key: nullify_non_finite(value) for key, value in row.items()}
        )
        for row in rows
    ]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_good(fetch):
    return fetch.http_status == 200 and fetch.body is not None


def sort_fetches(fetches):
    return sorted(fetches, key=lambda fetch: (fetch.fetched_at, fetch.fetch_id))


def read_successful_fetches(folder, name, before=None, **filters):
    return [
        fetch
        for fetch in sort_fetches(table(folder, name))
        if is_good(fetch)
        and (before is None or fetch.fetched_at.date() < before)
        and all(getattr(fetch, column) == value for column, value in filters.items())
    ]


def latest(fetches, key=lambda fetch: (fetch.site_id, fetch.url)):
    return {key(fetch): fetch for fetch in sort_fetches(fetches)}


def current(folder, name, **filters):
    return list(latest(read_successful_fetches(folder, name, **filters)).values())


def file_name(url):
    return url.rsplit("/", 1)[-1]


def origin(url):
    return "/".join(url.split("/")[:3])


def number(value, commas=False):
    if not isinstance(value, str):
        return value if isinstance(value, float) else None
    text = (value.replace(",", "") if commas else value).strip()
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return float(text) if math.isfinite(float(text)) else None
    return None


DATE_PATTERNS = {
    "iso": r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)",
    "us": r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})",
    "form": r"(?P<d>\d\d)/(?P<m>\d\d)/(?P<y>\d{4})",
    "trade": rf"(?P<d>\d\d?) (?P<m>{'|'.join(MONTHS)}) (?P<y>\d{{4}})",
    "month": rf"(?P<d>)(?P<m>{'|'.join(MONTHS)})-(?P<y>\d{{4}})",
}


def day(value, *date_formats):
    if not isinstance(value, str):
        return value if isinstance(value, date) else None
    for date_format in date_formats:
        if match := re.fullmatch(DATE_PATTERNS[date_format], value, re.ASCII):
            month = (
                MONTHS.index(match["m"]) + 1
                if match["m"] in MONTHS
                else int(match["m"])
            )
            try:
                return date(int(match["y"]), month, int(match["d"] or 1))
            except ValueError:
                return None
    return None


def parse_time(value):
    if isinstance(value, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ)?", value
    ):
        try:
            return datetime.fromisoformat(value.rstrip("Z"))
        except ValueError:
            return None
    return None


def days(start_date, end_date):
    return [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]


def normalize_whitespace(fragments):
    return " ".join("".join(fragments).split()) or None


def pad_rows(rows):
    width = max(map(len, rows), default=0)
    return [row + [None] * (width - len(row)) for row in rows]


class ParsedPage(HTMLParser):
    """Parse a page's tables, anchors, drop-downs and time elements. Assumes no nested tables."""

    def __init__(self, html):
        super().__init__()
        self.raw_tables = []
        self.anchors = []
        self.selects = []
        self.times = []
        self.collecting = {}
        self.feed(html)
        self.close()
        self.tables = [self.expand(rows) for rows in self.raw_tables]

    def handle_starttag(self, tag, attrs):
        element = SimpleNamespace(attrs=dict(reversed(attrs)), pieces=[], options=[])
        if tag == "table":
            self.raw_tables.append([])
        elif tag == "tr":
            self.collecting.pop("cell", None)
            self.raw_tables[-1].append([])
        elif tag in ("td", "th"):
            self.raw_tables[-1][-1].append(element)
            self.collecting["cell"] = element
        elif tag == "a":
            self.anchors.append(element)
            self.collecting["a"] = element
        elif tag == "select":
            self.selects.append(element)
        elif tag == "option":
            self.selects[-1].options.append(element)
            self.collecting["option"] = element
        elif tag == "time":
            self.times.append(element)

    def handle_endtag(self, tag):
        key_by_end_tag = {
            "td": "cell",
            "th": "cell",
            "tr": "cell",
            "table": "cell",
            "select": "option",
        }
        self.collecting.pop(key_by_end_tag.get(tag, tag), None)

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            for element in self.collecting.values():
                element.pieces.append(data)

    @staticmethod
    def expand(rows):
        cells = {}
        for r, row in enumerate(rows):
            for cell in row:
                c = next(c for c in range(10_000) if (r, c) not in cells)
                for row_offset in range(int(cell.attrs.get("rowspan", 1))):
                    for col_offset in range(int(cell.attrs.get("colspan", 1))):
                        cells[r + row_offset, c + col_offset] = normalize_whitespace(
                            cell.pieces
                        )
        width = max((c + 1 for _, c in cells), default=0)
        return [[cells.get((r, c)) for c in range(width)] for r in range(len(rows))]

    def table(self, index):
        return self.tables[index] if index < len(self.tables) else None

    def options(self, element_id):
        matches = [
            select for select in self.selects if select.attrs.get("id") == element_id
        ]
        return (
            [normalize_whitespace(option.pieces) for option in matches[0].options]
            if matches
            else []
        )


page = cache(ParsedPage)


@cache
def workbook(content):
    """Map each sheet name to {(row, column): text, number or date}. Return None if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, name):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
            name
        )

    def get_text(node, name):
        return normalize_whitespace(
            t.firstChild.data for t in node.getElementsByTagName(name) if t.firstChild
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type or raw_value is None:
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else raw_value or get_text(cell, "t")
            )
        if format_ids and format_ids[int(cell.getAttribute("s") or 0)] == "14":
            return date(1970, 1, 1) + timedelta(int(float(raw_value)) - 25569)
        return float(raw_value)

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    styles = [
        xf
        for group in find_elements("styles.xml", "cellXfs")
        for xf in group.childNodes
    ]
    format_ids = [xf.getAttribute("numFmtId") for xf in styles]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = 0
            for letter in letters:
                column = column * 26 + ord(letter) - ord("A") + 1
            if (cell_value := parse_cell(cell)) is not None:
                cells[int(row) - 1, column - 1] = cell_value
    return sheets


def sheet(content, name):
    cells = (workbook(content) or {}).get(name)
    if not cells:
        return None
    height, width = (max(position[axis] for position in cells) + 1 for axis in (0, 1))
    return [[cells.get((r, c)) for c in range(width)] for r in range(height)]


def parse_csv_records(text):
    reader = csv.reader(io.StringIO(text.removeprefix("\N{BOM}"), newline=""))
    return [[field or None for field in record] for record in reader if record]


def extract_json_array(text, name):
    try:
        document = json.loads(text)
    except ValueError:
        return None
    value = document.get(name) if isinstance(document, dict) else None
    return value if isinstance(value, list) else None


def simulate_incremental_append(batches, existing_rows=()):
    """Return the rows that would be appended by loading `batches` in order."""
    seen, appended_rows = set(existing_rows), []
    for batch in batches:
        appended_rows += [row for row in batch if row not in seen]
        seen.update(batch)
    return appended_rows

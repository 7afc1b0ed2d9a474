"""Parse CSV files stored in a DataFrame column.

Spark's CSV reader assumes one header for all files and matches columns by position. Raw files
each have their own header, preamble and malformed lines, so they are parsed into grids instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName, as_column

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
QUOTED_FIELD_PATTERN = rf'(?s)^"({QUOTED_TEXT_PATTERN})"?+(.*)'
BYTE_ORDER_MARK = "\ufeff"


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""', '"'), None)
        .when(
            field.startswith('"'),
            F.concat(unescaped, F.regexp_extract(field, QUOTED_FIELD_PATTERN, 2)),
        )
        .otherwise(field)
    )


def _parse_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), 1
    )
    return F.transform(fields, _unquote_field)


def csv_grid(text: ColumnOrName) -> Column:
    """Parse CSV text into records, each an array of untrimmed fields. Empty fields become null.

    Quoted fields may contain commas, line breaks and doubled quotes. A leading byte order mark and
    empty lines are skipped.
    """
    text_without_bom = F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")
    records = F.regexp_extract_all(text_without_bom, F.lit(RECORD_PATTERN), 1)
    return F.transform(F.array_remove(records, ""), _parse_fields)


def csv_failure_reason(grid: ColumnOrName) -> Column:
    """Return the rejection reason for a CSV grid, or null if it is valid.

    The reason is `empty_file` if there are no records, or `long_record` if any record has more
    fields than the header (the first record).
    """
    grid = as_column(grid)
    has_extra_fields = F.exists(
        grid, lambda record: F.size(record) > F.size(F.get(grid, 0))
    )
    return F.when(F.array_size(grid) == 0, "empty_file").when(
        has_extra_fields, "long_record"
    )

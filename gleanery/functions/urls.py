"""Extract raw URL components. Unlike `parse_url`, these functions accept malformed URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName, as_column

ORIGIN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"


def origin(url: ColumnOrName) -> Column:
    """Return the scheme and host, such as `https://example.org`, or '' if they are missing."""
    return F.regexp_extract(url, ORIGIN, 0)


def host(url: ColumnOrName) -> Column:
    return F.lower(F.substring_index(origin(url), "//", -1))


def after_origin(url: ColumnOrName) -> Column:
    return F.regexp_replace(url, ORIGIN, "")


def query_string(url: ColumnOrName) -> Column:
    """Return everything after the first question mark, or null if there is none."""
    return F.get(F.split(url, r"\?", 2), 1)


def file_name(url: ColumnOrName) -> Column:
    """Return the text after the last slash, or the whole string if it has no slash."""
    return F.substring_index(url, "/", -1)


def last_segment(url: ColumnOrName) -> Column:
    """Return the last non-empty path segment, ignoring trailing slashes."""
    return file_name(F.rtrim(url, F.lit("/")))


def to_absolute_url(href: ColumnOrName, page_url: ColumnOrName) -> Column:
    """Prepend the page's scheme and host to a link that starts with a slash."""
    href = as_column(href)
    return F.when(href.startswith("/"), F.concat(origin(page_url), href)).otherwise(
        href
    )

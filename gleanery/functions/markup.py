"""Extract links, drop-downs and dates from HTML pages.

These elements do not nest, so regular expressions can extract them within the JVM. Tables can nest
and have spanning cells; `gleanery.sources.html_tables` parses those using the same patterns.
Possessive quantifiers keep matching linear and prevent stack overflows on long pages.
"""

import html.entities
import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName, as_column, let
from gleanery.functions.dates import ISO_DATE, parse_leading_date
from gleanery.functions.strings import squeeze

TAG_NAME_END = r"(?=[\s/>])"
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
ATTRIBUTE = r"""[^\s/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?+"""
# Comments, scripts and stylesheets contain no elements or visible text.
HIDDEN = (
    r"<!--.*?(?:-->|\Z)"
    rf"|<script{TAG_NAME_END}.*?(?:</script\s*>|\Z)"
    rf"|<style{TAG_NAME_END}.*?(?:</style\s*>|\Z)"
)
# Declarations, unmatched end tags, and a tag truncated at the end of the page.
OTHER_MARKUP = r"<[a-z/!?][^>]*+(?:>|\Z)"
MARKUP = rf"{HIDDEN}|</?[a-z]{ATTRIBUTES}>|{OTHER_MARKUP}"

ENTITY = r"^&(#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z][A-Za-z0-9]*+(?!=));?"
# HTML decodes numeric entities in this control character range as Windows-1252.
CONTROL_CODES = range(0x80, 0xA0)


def _named_entities() -> Column:
    """Map named HTML entities to text. Spark scans maps linearly, so ASCII values come first."""
    entries = sorted(html.entities.html5.items(), key=lambda entry: entry[1])
    entities_json = json.dumps({f"&{name}": text for name, text in entries})
    return F.from_json(F.lit(entities_json), "map<string, string>")


def _decode_code_point(code: Column) -> Column:
    """Decode the code point of a numeric entity, returning U+FFFD if it is invalid."""
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    digits = F.hex(F.when(is_valid, code).otherwise(0xFFFD))
    c1_chars = "".join(map(chr, CONTROL_CODES))
    cp1252_chars = "".join(
        html.unescape(f"&#{code_point};") for code_point in CONTROL_CODES
    )
    return F.translate(
        F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32"), c1_chars, cp1252_chars
    )


def _decode_leading_entity(piece: Column) -> Column:
    """Decode the entity at the start of `piece`, if any, leaving the rest unchanged."""

    def decode(entity: Column) -> Column:
        digits = F.btrim(entity, F.lit("&#xX;"))
        code = (
            F.when(entity.rlike("^&#[xX]0*+[0-9a-fA-F]{7}"), "0")
            .when(entity.rlike("^&#[xX]"), F.conv(digits, 16, 10))
            .otherwise(digits)
        )
        numeric = F.when(
            entity.startswith("&#"), let(code.try_cast("int"), _decode_code_point)
        )
        decoded = numeric.when(
            entity != "", F.try_element_at(_named_entities(), entity)
        )
        return F.coalesce(
            F.concat(decoded, F.substr(piece, F.length(entity) + 1)), piece
        )

    return let(F.regexp_extract(piece, ENTITY, 0), decode)


def decode_entities(text: Column) -> Column:
    """Decode numeric and named entities in a single pass, leaving unknown names unchanged."""

    def decode(raw: Column) -> Column:
        pieces = F.transform(F.split(raw, "(?=&)"), _decode_leading_entity)
        return F.when(raw.contains("&"), F.array_join(pieces, "")).otherwise(raw)

    return let(text, decode)


def plain_text(content: ColumnOrName) -> Column:
    """Extract the text of an HTML fragment as a single line, or null if it has no text."""
    return let(
        decode_entities(F.regexp_replace(content, f"(?is){MARKUP}", "")), squeeze
    )


def _start_tag_pattern(tag: str) -> str:
    return f"<{tag}{TAG_NAME_END}{ATTRIBUTES}>"


def _content_until_pattern(stop_pattern: str) -> str:
    """Build a regex that consumes text and complete markup tokens up to `stop_pattern`."""
    return f"(?:[^<]++|(?!{stop_pattern})(?:{MARKUP}|<))*+"


def elements(page: ColumnOrName, tag: str, closed_by: str | None = None) -> Column:
    """Extract each `tag` element in document order as `struct<attributes, content>` of raw HTML.

    Content ends at the next start or end tag whose name matches the `closed_by` regex (`tag` by
    default), so missing end tags are tolerated.
    """
    start = _start_tag_pattern(tag)
    content = _content_until_pattern(f"</?(?:{closed_by or tag}){TAG_NAME_END}")
    return F.transform(
        F.regexp_extract_all(
            page, F.lit(rf"(?is)\G{_content_until_pattern(start)}({start}{content})"), 1
        ),
        lambda element: F.struct(
            F.regexp_extract(element, f"(?i)^<{tag}({ATTRIBUTES})>", 1).alias(
                "attributes"
            ),
            F.regexp_extract(element, f"(?is)^{start}(.*)", 1).alias("content"),
        ),
    )


def _split_attributes(attributes: Column) -> Column:
    return F.regexp_extract_all(attributes, F.lit(ATTRIBUTE), 0)


def _parse_attribute_value(assignment: Column) -> Column:
    value_pattern = r"""(?s)^[^=]*+=?+\s*+(?:"(.*)"|'(.*)'|(.*))\z"""
    return decode_entities(F.regexp_replace(assignment, value_pattern, "$1$2$3"))


def get_attribute(attributes: Column, name: str) -> Column:
    """Return the decoded value of the first attribute called `name`, or null if it is absent."""
    pattern = rf"(?i)^{re.escape(name)}\s*+(?:=|\z)"
    matches = F.filter(
        _split_attributes(attributes), lambda assignment: assignment.rlike(pattern)
    )
    return _parse_attribute_value(F.get(matches, 0))


def get_attribute_values(attributes: Column) -> Column:
    """Return the decoded values of all of an element's attributes."""
    return F.transform(_split_attributes(attributes), _parse_attribute_value)


def extract_select_options(page: ColumnOrName, element_id: str) -> Column:
    """Return the option texts of the first `select` with the given ID, or null if not found."""
    selects = F.filter(
        elements(page, "select"),
        lambda elem: get_attribute(elem["attributes"], "id") == element_id,
    )
    options = elements(
        F.get(selects, 0)["content"], "option", closed_by="option|optgroup"
    )
    return F.transform(options, lambda option: plain_text(option["content"]))


def page_date(page: ColumnOrName) -> Column:
    """Extract the publication date from the first `time` element, or null if there is none."""
    attrs = F.regexp_extract(
        page,
        f"(?is)^{_content_until_pattern(_start_tag_pattern('time'))}<time({ATTRIBUTES})>",
        1,
    )
    return let(
        get_attribute(attrs, "datetime"),
        lambda value: parse_leading_date(value, ISO_DATE),
    )


def has_table(page: ColumnOrName, table_index: int) -> Column:
    """Return whether the page has a table at this zero-based index, without parsing its cells."""
    start = _start_tag_pattern("table")
    return as_column(page).rlike(
        f"(?is)^(?:{_content_until_pattern(start)}{start}){{{table_index + 1}}}"
    )

"""Parse JSON responses stored in a DataFrame column."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName, let, quoted
from gleanery.operators.rows import compute_once
from gleanery.workspace import repartition_small_input

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
KEY_OR_STRING_PATTERN = rf'("{STRING_TAIL_PATTERN}\s*+:)|("){STRING_TAIL_PATTERN}'
# Matches a string array element that may contain embedded JSON.
NESTED_JSON_PATTERN = r'[\[,]\s*+"\s*+[{\[\\]'


def extract_json_array(body: ColumnOrName, field_name: str) -> Column:
    """Extract the elements of the array `field_name` as JSON strings.

    Returns null unless the entire body is a single valid JSON object containing that array. The
    body is wrapped in an envelope because `from_json` ignores trailing content. The envelope uses a
    random sentinel key, so a body cannot close it early or inject content into it.
    """
    sentinel = f"seal_{uuid.uuid4().hex}"
    envelope = F.concat(
        F.lit(f'{{"{sentinel}":['), body, F.lit(f',{{"{sentinel}":true}}]}}')
    )
    schema = f"{sentinel} array<struct<{quoted(field_name)}: array<string>, {sentinel}: boolean>>, corrupt string"

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = F.get(parsed[sentinel], 1)[sentinel] & parsed["corrupt"].isNull()
        return F.when(is_valid, F.get(parsed[sentinel], 0)[field_name])

    return let(F.from_json(envelope, schema, STRICT_JSON_OPTIONS), unwrap_envelope)


def _extract_json_objects(body: Column, field_name: str) -> Column:
    """Like `extract_json_array`, but null out string elements that would parse as objects."""
    elements = extract_json_array(body, field_name)
    masked_elements = extract_json_array(
        F.regexp_replace(body, KEY_OR_STRING_PATTERN, "$1$2$2"), field_name
    )
    objects = F.zip_with(
        elements, masked_elements, lambda text, masked: F.when(masked != "", text)
    )
    return F.when(body.rlike(NESTED_JSON_PATTERN), objects).otherwise(elements)


def parse_json_records(
    responses_df: DataFrame, field_name: str, schema: str
) -> DataFrame:
    """Replace `body` with `records` (its `field_name` array parsed with `schema`) and a `reason`.

    Elements are parsed individually, so a type mismatch nulls only the affected field.
    """
    records = F.transform(
        _extract_json_objects(F.col("body"), field_name),
        lambda x: F.from_json(x, schema),
    )
    return (
        compute_once(repartition_small_input(responses_df), records=records)
        .withColumn("reason", F.when(F.col("records").isNull(), "bad_json"))
        .drop("body")
    )

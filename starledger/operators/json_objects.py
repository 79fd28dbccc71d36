"""Strict parsing of JSON string columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, size, when

from starledger.functions import ColumnOrName, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}


def with_json_object(
    df: DataFrame, json_col: ColumnOrName, schema: str, output_col: str
) -> DataFrame:
    """Parse `json_col` into the struct or map column `output_col`, which is null unless the input is one JSON object.

    A field with a type mismatch becomes null without affecting the other fields. A truncated document, an array,
    a scalar or an object with trailing content makes the whole result null.

    On its own, `from_json` stops at the end of the first object and returns partial results for malformed input.
    The text is therefore wrapped in an envelope whose end marker is reached only by well-formed input. The few
    documents flagged as corrupt are parsed again to distinguish type mismatches from syntax errors.
    """
    wrapped = concat(lit('{"documents":['), json_col, lit('],"ended":true}'))
    parsed = from_json(
        wrapped,
        f"documents array<{schema}>, ended boolean, suspect string",
        _STRICT_JSON_OPTIONS,
    )
    envelope = col("_frame")
    well_formed = (
        envelope.suspect.isNull()
        | from_json(envelope.suspect, "ended boolean", _STRICT_JSON_OPTIONS).ended
    )
    is_single_document = envelope.ended & (size(envelope.documents) == 1) & well_formed
    return (
        df.withColumn("_frame", evaluate_once(parsed))
        .withColumn(output_col, when(is_single_document, get(envelope.documents, 0)))
        .drop("_frame")
    )

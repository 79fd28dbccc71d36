"""Schema validation and CSV serialization for rows received as JSON text from another warehouse."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    forall,
    inline,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    when,
    zip_with,
)

from starledger.functions import typed_literal, is_true, let_binding, evaluate_once
from starledger.functions.csv_text import INTEGER_PATTERN, plain_decimal, quote
from starledger.functions.times import format_time, parse_time
from starledger.operators.json_objects import with_json_object
from starledger.publish.datasets import Datasets

_FIELDS_BY_DATASET_TYPE = (
    "map<string, array<struct<name string, type_name string, is_required boolean>>>"
)


def find_schema_violations(df: DataFrame, datasets: Datasets) -> DataFrame:
    """Return one row per schema violation in `row_json`.

    `problem` is 'shape' if the row's structure is invalid, and otherwise 'required' or 'type' for each invalid column.
    """
    shape_violation = array(
        struct(lit("").alias("column_name"), lit("shape").alias("problem"))
    )
    column_violations = transform(
        F.filter("_cells", lambda cell: cell.written.isNull()),
        lambda cell: struct(
            cell.column_name.alias("column_name"),
            when(cell.is_null, "required").otherwise("type").alias("problem"),
        ),
    )
    return _with_parsed_cells(df, datasets).select(
        "row_id", "dataset", inline(coalesce(column_violations, shape_violation))
    )


def render_csv_lines(df: DataFrame, datasets: Datasets) -> DataFrame:
    """Serialize each valid row as a `csv_line` using the published value formats."""
    csv_fields = col("_cells.written")
    valid_df = _with_parsed_cells(df, datasets).filter(forall(csv_fields, isnotnull))
    return valid_df.select(
        "row_id", "dataset", array_join(csv_fields, ",").alias("csv_line")
    )


def _with_parsed_cells(df: DataFrame, datasets: Datasets) -> DataFrame:
    """Add `_cells`, an array with one element per declared column.

    `_cells` is null unless the row is a JSON object with exactly the declared keys, in order.
    The schema is looked up per row, so all datasets are processed in one pass without a shuffle.
    """
    fields_by_dataset = {
        name: [asdict(field) for field in dataset.fields]
        for name, dataset in datasets.items()
    }
    fields = typed_literal(fields_by_dataset, _FIELDS_BY_DATASET_TYPE)[col("dataset")]
    values = transform(
        map_values("_row"),
        lambda value: struct(
            value.cast("string").alias("text"), schema_of_variant(value).alias("kind")
        ),
    )

    def build_cell(field: Column, value: Column) -> Column:
        is_null = value.text.isNull()
        csv_field = when(~is_null, _write(value, field.type_name)).when(
            ~field.is_required, ""
        )
        return struct(
            field["name"].alias("column_name"),
            is_null.alias("is_null"),
            csv_field.alias("written"),
        )

    has_expected_keys = is_true(map_keys("_row") == fields["name"])
    cells = when(has_expected_keys, zip_with(fields, values, build_cell))
    return with_json_object(df, "row_json", "map<string, variant>", "_row").withColumn(
        "_cells", evaluate_once(cells)
    )


def _write(value: Column, type_name: Column) -> Column:
    """Format a JSON value as a CSV field of the declared type, or return null on a type mismatch."""
    text, variant_type = value.text, value.kind
    is_string = variant_type == "STRING"
    is_number = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
        "DECIMAL"
    )
    number = when(~text.endswith("Infinity"), plain_decimal(text.try_cast("double")))
    # Warehouses quote 64-bit integers. Normalize them as strings to avoid losing precision.
    integer = (
        when(variant_type == "BIGINT", text)
        .when(
            text.rlike(INTEGER_PATTERN),
            regexp_replace(text, r"^(?:\+|-(?=0+\z))?(-?)0*(?=[0-9])", "$1"),
        )
        .when((variant_type == "DOUBLE") & ~number.contains("."), number)
    )
    boolean = when(text.isin("true", "1", "1.0"), "true").when(
        text.isin("false", "0", "0.0"), "false"
    )
    timestamp = when(text.contains("T") | text.contains(" "), parse_time(text))
    return (
        when(type_name == "integer", integer)
        .when(type_name == "number", when(is_number, number))
        .when(type_name == "boolean", when(~is_string, boolean))
        .when(type_name == "timestamp", let_binding(timestamp, format_time))
        .when(is_string, quote(text))
    )

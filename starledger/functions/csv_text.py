"""Column expressions for splitting CSV text and for formatting and parsing published values.

Spark's CSV source only works on files, rewrites line breaks inside quoted values and writes doubles in scientific
notation. Published datasets are compared by hash, so these expressions preserve the exact bytes instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    format_string,
    get,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rpad,
    substring,
    substring_index,
    transform,
    when,
)

from starledger.functions import ColumnOrName, as_column, let_binding
from starledger.functions.times import format_time, parse_date, parse_time

# Possessive quantifiers prevent backtracking, so long records cannot overflow the stack.
_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A decimal with at most this many digits is already the shortest representation of the double it parses to.
_DOUBLE_SAFE_DIGITS = 15


def split_records(content: ColumnOrName) -> Column:
    """Split CSV content into records, header included, without line endings. Quoted line breaks are preserved."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 1)


def extract_header(content: ColumnOrName) -> Column:
    """Return the first record of a file, or null if the file is empty."""
    content = as_column(content)
    return when(content != "", regexp_extract(content, _RECORD_PATTERN, 1))


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields with their quotes intact; call `unquote` on the ones you need."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def parse_field_names(header: ColumnOrName) -> Column:
    """Parse the column names from a header record."""
    return transform(split_fields(header), unquote)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a quoted field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def quote(text: Column) -> Column:
    """Escape text as a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def join_fields(fields: Iterable[Column]) -> Column:
    """Join formatted fields into a CSV record; nulls become empty fields."""
    return array_join(array(*fields), ",", "")


def format_field(value: Column, type_name: str) -> Column:
    """Format a typed value as a CSV field for a published dataset."""
    match type_name:
        case "string":
            return quote(value)
        case "number":
            return plain_decimal(value.cast("double"))
        case "timestamp":
            return format_time(value)
        case "integer" | "boolean" | "date":
            return value.cast("string")
    raise ValueError(f"unknown column type {type_name!r}")


def parse_field(text: Column, spark_type: str) -> Column:
    """Parse unquoted text in the published format into the given Spark type, returning null if invalid."""
    match spark_type:
        case "string":
            return text
        case "int" | "bigint":
            return when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))
        case "double":
            return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
        case "boolean":
            return when(text == "true", True).when(text == "false", False)
        case "date":
            return parse_date(text)
        case "timestamp":
            return parse_time(text)
    raise ValueError(f"no published format for type {spark_type!r}")


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, with no exponent or trailing '.0'."""
    number_str = number.cast("string")
    is_plain = (length(number_str) <= _DOUBLE_SAFE_DIGITS) & ~number_str.contains("E")
    magnitude = let_binding(
        _format_shortest_scientific(F.abs(number)), _scientific_to_decimal
    )
    signed = concat(when(number < 0, "-").otherwise(""), magnitude)
    return when(is_plain, regexp_replace(number_str, r"\.0\z", "")).otherwise(signed)


def _format_shortest_scientific(number: Column) -> Column:
    """Format in scientific notation, trying lower precisions first because Java 17 can print redundant digits."""
    candidates = [
        format_string(f"%.{digits - 1}e", number)
        for digits in (_DOUBLE_SAFE_DIGITS, 16, 17)
    ]
    return get(
        F.filter(array(*candidates), lambda text: text.try_cast("double") == number), 0
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    point_position = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(
            point_position <= 0,
            concat(lit("0."), repeat(lit("0"), -point_position), digits),
        )
        .when(point_position >= length(digits), rpad(digits, point_position, "0"))
        .otherwise(overlay(digits, lit("."), point_position + 1, 0))
    )

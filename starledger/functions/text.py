"""String column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, octet_length, replace

from starledger.functions import ColumnOrName, as_column

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` only removes spaces."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def count_occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal substring."""
    text = as_column(text)
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("bigint")

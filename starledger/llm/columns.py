"""Column expressions for text processing that scale to very long documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    lit,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
)

from starledger.functions import ColumnOrName, as_column, let_binding

_PREFIX_SUM_BLOCK_SIZE = 128
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def text_digest(text: ColumnOrName) -> Column:
    """Return the binary SHA-256 digest of a text, for use as a deduplication key. Null is treated as empty."""
    return unhex(sha2(text_or_empty(text), 256))


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array, computed in blocks because each append copies the array."""
    zero = lit(0).cast("long")

    def scan(numbers: Column, initial: Column) -> Column:
        return aggregate(
            numbers,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(numbers: Column) -> Column:
        block_starts = sequence(lit(1), size(numbers) + 1, lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(numbers, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        return let_binding(
            scan(block_totals, zero),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, size(block)),
            ),
        )

    return flatten(let_binding(let_binding(values, split_into_blocks), scan_blocks))


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring for each span. `start` and `end` are zero-based code point offsets; `end` is exclusive.

    `substring` scans a string from the beginning on every call. Encoding to fixed-width UTF-32 allows random access.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        chunk = substring(
            utf32,
            (4 * span["start"] + 1).cast("int"),
            (4 * (span["end"] - span["start"])).cast("int"),
        )
        return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

    return let_binding(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )

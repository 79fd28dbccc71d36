"""Read and write ordered CSV datasets, stored as a directory of part files that each include the header."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    count,
    floor,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    struct,
    when,
)

from starledger.functions import typed_literal, evaluate_once, parse_sort_order
from starledger.functions.csv_text import (
    parse_field_names,
    extract_header,
    split_fields,
    split_records,
    unquote,
)
from starledger.operators.ordering import SLICE_OFFSET, SLICE_ID, sort_into_slices
from starledger.sources.files import Folder

# Keep part files small: multiline CSV is not splittable, and each file is hashed in full.
PART_BYTES = 32 * 1024 * 1024

_LINE_END = "\r\n"
_PART_COLUMN = "records_before"
_PART_DIGITS = 15


class NullRecordError(ValueError):
    """Raised when the record expression evaluates to null for one or more rows."""


def write_ordered_csv(
    df: DataFrame,
    path: str,
    *,
    header: str,
    record: Column,
    order: Sequence[str],
    part_bytes: int = PART_BYTES,
    records_before: int = 0,
) -> int:
    """Write each row's `record` to a new directory as UTF-8 with CRLF line endings, and return the record count.

    Each part's directory is named after its record offset, starting at `records_before`. Reading the parts in name
    order yields the records sorted by `order`, where a `-` prefix means descending. A part contains the records that
    start within one byte range of size `part_bytes`, so the same input produces identical files on any cluster.
    """
    records_df = df.select(
        *(name.removeprefix("-") for name in order), record.alias("_line")
    )
    sliced_df = sort_into_slices(records_df, parse_sort_order(order))
    record_size = octet_length("_line") + len(_LINE_END)
    stats_df = sliced_df.groupBy(SLICE_ID).agg(
        struct(count("*"), count("_line"), F.sum(record_size))
    )
    slice_stats = dict(stats_df.collect())
    if not slice_stats:
        part_dir = Folder(df.sparkSession, f"{path}/{format_part_name(records_before)}")
        part_dir.create_text("part-00000.txt", header + _LINE_END)
        return 0
    row_counts, non_null_counts, slice_sizes = zip(
        *(
            slice_stats.get(slice_id, (0, 0, 0))
            for slice_id in range(max(slice_stats) + 1)
        )
    )
    if non_null_counts != row_counts:
        raise NullRecordError(
            f"{sum(row_counts) - sum(non_null_counts)} of {sum(row_counts)} rows have a null record"
        )

    slice_starts = list(accumulate(row_counts, initial=records_before))
    numbered_df = sliced_df.withColumn(
        "_position",
        typed_literal(slice_starts, "array<bigint>")[col(SLICE_ID)] + col(SLICE_OFFSET),
    )
    part_offsets = _compute_part_offsets(
        numbered_df, record_size, slice_sizes, part_bytes
    )
    offsets_by_slice = [
        part_offsets[bisect_right(part_offsets, lo) - 1 : bisect_left(part_offsets, hi)]
        for lo, hi in pairwise(slice_starts)
    ]
    position = col("_position")
    candidate_offsets = typed_literal(offsets_by_slice, "array<array<bigint>>")[
        col(SLICE_ID)
    ]
    header_prefix = when(position == col("_start"), header + _LINE_END).otherwise("")
    (
        numbered_df.withColumn(
            "_start",
            array_max(F.filter(candidate_offsets, lambda offset: offset <= position)),
        )
        .select(
            lpad("_start", _PART_DIGITS, "0").alias(_PART_COLUMN),
            position,
            concat(header_prefix, "_line").alias("_line"),
        )
        .repartition(_PART_COLUMN)
        .sortWithinPartitions(_PART_COLUMN, position)
        .drop(position)
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(_PART_COLUMN)
        .text(path, compression="none", lineSep=_LINE_END)
    )
    return sum(row_counts)


def _compute_part_offsets(
    numbered: DataFrame,
    record_size: Column,
    slice_sizes: Sequence[int],
    part_bytes: int,
) -> list[int]:
    """Return the offset of each part's first record. Shuffles only the record sizes, not their content."""
    slice_byte_offset = typed_literal(
        list(accumulate(slice_sizes, initial=0)), "array<bigint>"
    )[col(SLICE_ID)]
    byte_offset = (
        slice_byte_offset
        + F.sum("_size").over(Window.partitionBy(SLICE_ID).orderBy("_position"))
        - col("_size")
    )
    sizes_df = numbered.select(SLICE_ID, "_position", record_size.alias("_size"))
    grouped_by_part = sizes_df.withColumn(
        "_part", floor(byte_offset / part_bytes)
    ).groupBy("_part")
    return sorted(
        offset for _, offset in grouped_by_part.agg(F.min("_position")).collect()
    )


def format_part_name(records_before: int) -> str:
    """Return a part's directory name, which encodes its record offset so parts can be numbered independently."""
    return f"{_PART_COLUMN}={records_before:0{_PART_DIGITS}d}"


def list_part_names(folder: Folder) -> list[str]:
    """Return the sorted names of the part directories written by `write_ordered_csv`."""
    return folder.glob(f"{_PART_COLUMN}=*")


def csv_reader(spark: SparkSession, **options: object) -> DataFrameReader:
    """Return a CSV reader for files with a header, quotes escaped by doubling, and multiline fields."""
    quote_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    return spark.read.format("csv").options(
        header=True,
        multiLine=True,
        recursiveFileLookup=True,
        **quote_options,
        **options,
    )


def read_ordered_csv(
    spark: SparkSession, paths: Sequence[str], schema: str, numbered: bool = False
) -> DataFrame:
    """Read the output of `write_ordered_csv`, optionally adding a 1-based `record_no`. Empty fields are read as null.

    The reading job fails if a header or a value does not match the schema.
    """
    # An explicit line separator stops Spark from normalizing line breaks inside quoted fields.
    reader = csv_reader(spark, lineSep=_LINE_END, mode="FAILFAST", enforceSchema=False)
    records_df = reader.schema(schema).load(list(paths))
    if not numbered:
        return records_df
    row_number = F.row_number().over(
        Window.partitionBy(_PART_COLUMN).orderBy("_arrival")
    )
    indexed_df = records_df.withColumns(
        {
            _PART_COLUMN: _parse_part_offset("_metadata.file_path"),
            "_arrival": monotonically_increasing_id(),
        }
    )
    return indexed_df.select(
        (col(_PART_COLUMN) + row_number).alias("record_no"), *records_df.columns
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the Spark output files under `path`, one row per file with `file_path` and text `content`."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        col("path").alias("file_path"), col("content").cast("string")
    )


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw `content` and the `records_before` offset of each part written by `write_ordered_csv`."""
    return read_whole_files(spark, path).select(
        evaluate_once(_parse_part_offset("file_path")).alias(_PART_COLUMN), "content"
    )


def _parse_part_offset(path_col: str) -> Column:
    return regexp_extract(path_col, rf"/{_PART_COLUMN}=(\d+)/[^/]+\z", 1).try_cast(
        "bigint"
    )


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode the CSV text in `content` into one row per data record, with a 1-based `record_no` and `csv_line`."""
    return (
        files_df.select(
            "*", posexplode(split_records("content")).alias("record_no", "csv_line")
        )
        .filter(col("record_no") > 0)
        .withColumn("record_no", col("record_no").cast("bigint"))
        .drop("content")
    )


def explode_fields(
    files_df: DataFrame, column_mapping: Mapping[str, Column]
) -> DataFrame:
    """Explode CSV text like `explode_records`, extracting the requested fields by header name as string columns.

    `column_mapping` maps output columns to header names. Empty or missing fields are null. `in_header` is a struct
    with one flag per output column indicating whether the header contains it. `is_aligned` indicates whether the
    record has the same number of fields as the header.
    """
    position_cols = [
        array_position("_names", name).cast("int").alias(column)
        for column, name in column_mapping.items()
    ]
    indexed_df = (
        files_df.withColumn("_names", parse_field_names(extract_header("content")))
        .select(
            "*",
            size("_names").alias("_width"),
            evaluate_once(struct(*position_cols)).alias("_places"),
        )
        .drop("_names")
    )
    positions = {column: col("_places")[column] for column in column_mapping}
    return (
        explode_records(indexed_df)
        .withColumn("_fields", evaluate_once(split_fields("csv_line")))
        .select(
            "*",
            (size("_fields") == col("_width")).alias("is_aligned"),
            struct(
                *((positions[column] > 0).alias(column) for column in column_mapping)
            ).alias("in_header"),
            *(
                nullif(unquote(get("_fields", positions[column] - 1)), lit("")).alias(
                    column
                )
                for column in column_mapping
            ),
        )
        .drop("_fields", "_width", "_places", "csv_line")
    )

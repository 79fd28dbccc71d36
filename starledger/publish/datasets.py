"""Schemas, CSV writer and CSV parsers for the six public datasets."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starledger.functions import all_of
from starledger.functions.csv_text import format_field, join_fields, parse_field
from starledger.sources.csv_files import (
    PART_BYTES,
    NullRecordError,
    explode_fields,
    write_ordered_csv,
)
from starledger.sources.inputs import collect_settings

# Sort keys per dataset. Each defines a total order; except for site_kpis, the record's name is the final tiebreaker.
DATASET_SORT_ORDER = {
    "site_kpis": ("-snapshot_date",),
    "repo_top": ("-snapshot_date", "popularity_rank", "repo_full_name"),
    "repo_trend_monthly": ("snapshot_month", "repo_full_name"),
    "owner_summary": ("-snapshot_date", "-total_stars", "-repo_count", "owner_group"),
    "language_summary": ("-snapshot_date", "-total_stars", "-repo_count", "language"),
    "topic_summary": ("-snapshot_date", "-total_stars", "-repo_count", "topic"),
}
DATASET_FILES = tuple(f"{name}.csv" for name in DATASET_SORT_ORDER)

# Spark types accepted on export for each declared type. The first is the type used on read.
_SPARK_TYPES = {
    "string": ("string",),
    "integer": ("bigint", "int", "smallint", "tinyint"),
    "number": ("double", "float", "decimal", "bigint", "int"),
    "boolean": ("boolean",),
    "date": ("date",),
    "timestamp": ("timestamp",),
}

# The dashboard reads these columns as 32-bit integers.
DASHBOARD_TYPES = {"popularity_rank": "int", "days_since_push": "int"}


class ExportError(RuntimeError):
    """Raised when a dataset or build is invalid and cannot be published or read."""


@dataclass(frozen=True)
class Field:
    """A column definition in a dataset schema."""

    name: str
    type_name: str
    is_required: bool = True


@dataclass(frozen=True)
class Dataset:
    """The declared schema of a dataset, with fields in published column order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The Spark read schema as a DDL string."""
        spark_types = (
            DASHBOARD_TYPES.get(field.name, _SPARK_TYPES[field.type_name][0])
            for field in self.fields
        )
        return ", ".join(
            f"{name} {spark_type}"
            for name, spark_type in zip(self.columns, spark_types)
        )

    @property
    def file_name(self) -> str:
        """The dataset's file name within a build folder."""
        return f"{self.name}.csv"

    @property
    def model(self) -> str:
        """The name of the warehouse model the dataset is exported from."""
        return f"publish_{self.name}" if self.name.endswith("_summary") else self.name


Datasets = Mapping[str, Dataset]


def load_datasets(dataset_columns_df: DataFrame) -> dict[str, Dataset]:
    """Load dataset schemas from a settings table with one row per column."""
    rows = sorted(
        set(collect_settings(dataset_columns_df)),
        key=lambda row: (row.dataset, row.column_no),
    )
    return {
        name: Dataset(
            name,
            tuple(
                Field(row.column_name, row.type_name, row.is_required)
                for row in column_rows
            ),
        )
        for name, column_rows in groupby(rows, key=lambda row: row.dataset)
    }


def write_dataset(
    df: DataFrame, dataset: Dataset, path: str, part_bytes: int = PART_BYTES
) -> int:
    """Write a model as sorted CSV and return the record count.

    Column mismatches, type mismatches and nulls in required columns raise `ExportError` before anything is written.
    """
    _validate_schema(df, dataset)
    required_cols = [field.name for field in dataset.fields if field.is_required]
    has_required_values = all_of(map(isnotnull, required_cols))
    csv_line = join_fields(
        format_field(col(field.name), field.type_name) for field in dataset.fields
    )
    try:
        return write_ordered_csv(
            df,
            path,
            header=",".join(dataset.columns),
            record=when(has_required_values, csv_line),
            order=DATASET_SORT_ORDER[dataset.name],
            part_bytes=part_bytes,
        )
    except NullRecordError as error:
        null_counts = (
            df.agg(*(count_if(isnull(name)).alias(name) for name in required_cols))
            .first()
            .asDict()
        )
        violations = {name: count for name, count in null_counts.items() if count}
        raise ExportError(
            f"{dataset.name}: nulls in required columns: {violations}"
        ) from error


def parse_csv_permissive(
    files_df: DataFrame,
    dataset: Dataset,
    type_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the CSV text in `content` into one typed row per record, with null for unparseable values.

    Columns are matched by header name, and `type_overrides` sets the Spark type of individual columns. An empty
    field becomes '' in a required string column and null elsewhere. Returns the `explode_fields` columns plus
    `is_readable`, which is true if the header has every column, the record aligns with it, and every value parsed.
    """
    parsed_cols, checks = {}, [col("is_aligned")]
    for field in dataset.fields:
        field_col = col(field.name)
        checks.append(col("in_header")[field.name])
        if field.type_name != "string":
            parsed_cols[field.name] = parse_field(
                field_col,
                (type_overrides or {}).get(
                    field.name, _SPARK_TYPES[field.type_name][0]
                ),
            )
            checks.append(field_col.isNotNull() | col("_is_empty")[field.name])
        elif field.is_required:
            parsed_cols[field.name] = coalesce(field_col, lit(""))
    is_empty = struct(*(isnull(name).alias(name) for name in dataset.columns))
    return (
        explode_fields(files_df, {name: lit(name) for name in dataset.columns})
        .withColumns(parsed_cols | {"_is_empty": is_empty})
        .withColumn("is_readable", all_of(checks))
        .drop("_is_empty")
    )


def parse_csv_with_error_flags(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse CSV files into typed rows with `record_no` and `is_readable`, passing through the other input columns.

    All dataset columns are null for a malformed record.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    value_cols = (
        when(col("is_readable"), col(name)).alias(name) for name in dataset.columns
    )
    return parse_csv_permissive(files_df, dataset, DASHBOARD_TYPES).select(
        *passthrough_cols, "record_no", "is_readable", *value_cols
    )


def _validate_schema(df: DataFrame, dataset: Dataset) -> None:
    if df.columns != dataset.columns:
        raise ExportError(
            f"{dataset.name}: has the columns {df.columns} instead of {dataset.columns}"
        )
    for field, (_, spark_type) in zip(dataset.fields, df.dtypes):
        if spark_type.partition("(")[0] not in _SPARK_TYPES[field.type_name]:
            raise ExportError(
                f"{dataset.name}: {field.name} is {spark_type}, which is no {field.type_name}"
            )

"""Test helpers for collecting, inspecting and comparing Spark results."""

import importlib
import math
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

import starledger
from starledger.plain_sql import load_sql
from starledger.sources.inputs import SCHEMAS, input_path
from tests.builders import make_df


def _discover_queries_with_sql() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find queries with a SQL file of the same name. The two exclusions are intermediate inputs, not results."""
    queries_by_name = {}
    for path in sorted(Path(starledger.__file__).parent.glob("*/sql/*.sql")):
        queries_module = importlib.import_module(
            f"starledger.{path.parents[1].name}.queries"
        )
        if hasattr(queries_module, path.stem) and path.stem not in (
            "monthly_rows",
            "staged_files",
        ):
            queries_by_name[path.stem] = getattr(queries_module, path.stem)
    return queries_by_name


QUERIES_WITH_SQL = _discover_queries_with_sql()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts keyed by column name, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame) -> list:
    """Collect the first column, preserving row order."""
    return df.toArrow().column(0).to_pylist()


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: list,
    input_type: str = "string",
) -> list:
    """Apply a column function to each input value and return the results."""
    return values(
        make_df(
            spark, f"input {input_type}", [{"input": value} for value in inputs]
        ).select(function(col("input")))
    )


def read_data_files(directory: Path) -> dict[Path, bytes]:
    """Read all part files under a directory, keyed and sorted by relative path."""
    return {
        path.relative_to(directory): path.read_bytes()
        for path in sorted(directory.rglob("part-*"))
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def capture_physical_plans(
    query: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> str:
    """Return the physical plans of every DataFrame a query checkpoints or writes, followed by that of its result."""
    dataframe_cls, plans = type(spark.range(0)), []

    def record_plan(method: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: object) -> object:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df, *args)

        return wrapper

    with patch.multiple(
        dataframe_cls,
        checkpoint=record_plan(dataframe_cls.checkpoint),
        write=property(record_plan(dataframe_cls.write.fget)),
    ):
        result_df = query(spark, data_dir)
    return "\n".join([*plans, get_executed_plan(result_df)])


def sql_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for table in SCHEMAS:
        path = Path(input_path(data_dir, table))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL statement in DuckDB and return its rows as dicts."""
    return sql_connection(data_dir).sql(load_sql(name)).to_arrow_table().to_pylist()


def assert_matches_sql(
    actual: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    """Assert that the result has the same columns, types and rows as the SQL statement's output, in any order."""
    assert_same_rows(actual, connection.sql(statement).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equality as multisets of rows. Doubles use a tolerance because summation order affects rounding."""
    actual, expected = _normalize_rows(actual), _normalize_rows(expected)
    assert _column_types(actual) == _column_types(expected), set(
        _column_types(actual).items()
    ) ^ set(_column_types(expected).items())
    columns = sorted(
        actual.column_names,
        key=lambda name: (_column_types(actual)[name] == "double", name),
    )
    actual_rows, expected_rows = (
        sorted(table.select(columns).to_pylist(), key=repr)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            mismatches = {
                name: (actual_row[name], expected_row[name])
                for name in columns
                if not _values_equal(actual_row[name], expected_row[name])
            }
            assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("<")[0] for field in table.schema}


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11)
    return left == right

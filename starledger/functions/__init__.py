"""Column expression helpers. All use built-in Spark functions, avoiding Python UDFs."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    lit,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def typed_literal(value: object, spark_type: str) -> Column:
    """Convert nested lists and dicts to an array, map or struct literal. None becomes a typed null."""
    if value is None:
        return lit(None).cast(spark_type)
    return from_json(lit(json.dumps(value, default=str)), spark_type)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def parse_sort_order(names: Iterable[str]) -> list[Column]:
    """Convert column names to sort expressions; a leading minus means descending."""
    return [desc(name[1:]) if name.startswith("-") else asc(name) for name in names]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Spark inlines an ordinary projection into downstream filters and into the loop of a downstream explode.
    Generators are not inlined in either case.
    """
    return explode(array(value))


def let_binding(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once for reuse in `func`. Also works inside higher-order functions."""
    return transform(array(value), lambda x: func(x))[0]

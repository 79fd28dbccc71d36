"""Track the top row per key of a stream as a changelog, and maintain totals incrementally from it.

A streaming aggregation keeps each key's top row in Spark's state store, but does not emit the row an update replaces.
Top rows are therefore also logged, and each batch looks up its own keys to derive the deltas: the new row with
`sign` 1, and a retraction of the previous row with `sign` -1. State never expires, so rows may be arbitrarily late.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, struct, when, xxhash64

from starledger.functions import all_of
from starledger.operators.ranking import first_per_key, top_n_per_group
from starledger.sources.commits import BatchId
from starledger.sources.scratch import Workspace
from starledger.sources.tables import BucketedTable, Table

SIGN_COLUMN = "sign"

_HASH_COLUMN = "key_hash"
_BATCH_COLUMN = "batch_no"


def get_top_row_per_key(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values per key. Spark pre-aggregates hot keys before the shuffle."""
    value_columns = (name for name in stream.columns if name not in (*keys, *order_by))
    return (
        stream.groupBy(*keys)
        .agg(F.max(struct(*order_by, *value_columns)).alias("best"))
        .select(*keys, "best.*")
    )


class UpsertLog:
    """Log of each micro-batch's upserts, with at most one row per key and batch. The last batch can be replayed.

    A batch reads only the buckets that contain its keys. Hashes prune the lookup; the full keys resolve collisions.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 16
    ):
        self.keys = keys
        self.table = BucketedTable(
            spark,
            root,
            f"{_HASH_COLUMN} bigint, {_BATCH_COLUMN} bigint",
            _HASH_COLUMN,
            buckets,
        )

    def changes(self, upserts: DataFrame, batch: BatchId) -> DataFrame:
        """Log a batch's upserts and return them with `sign` 1, plus the rows they replace with `sign` -1."""
        with Workspace(self.table.spark) as workspace:
            # Materialize first: stateful batches run without AQE, so each task would write one file per bucket.
            history = self._record(workspace.keep(upserts), batch)
        next_batch_no = lead(_BATCH_COLUMN).over(
            Window.partitionBy(_HASH_COLUMN, *self.keys).orderBy(_BATCH_COLUMN)
        )
        sign = when(col(_BATCH_COLUMN) == batch.number, 1).when(
            next_batch_no == batch.number, -1
        )
        return history.select(*upserts.columns, sign.alias(SIGN_COLUMN)).dropna(
            subset=[SIGN_COLUMN]
        )

    def new_firsts(
        self, upserts: DataFrame, batch: BatchId, order_by: Sequence[str]
    ) -> DataFrame:
        """Log only the key and `order_by` columns. Return the upserts that sort before all prior rows of their key."""
        history = self._record(upserts.select(*self.keys, *order_by), batch)
        first_rows = first_per_key(
            history, [_HASH_COLUMN, *self.keys], [*order_by, _BATCH_COLUMN]
        ).filter(col(_BATCH_COLUMN) == batch.number)
        return upserts.join(
            first_rows,
            all_of(upserts[key].eqNullSafe(first_rows[key]) for key in self.keys),
            "left_semi",
        )

    def compact(self) -> None:
        """Retain the latest two rows per key, which is all that `changes` needs even when a batch is replayed."""
        latest_rows = top_n_per_group(
            self.table.read(),
            [_HASH_COLUMN, *self.keys],
            [desc(_BATCH_COLUMN)],
            2,
            "_rank",
        )
        self.table.replace(latest_rows.drop("_rank"))

    def _record(self, upserts: DataFrame, batch: BatchId) -> DataFrame:
        """Append the upserts idempotently and return them with all earlier rows that share their key hashes."""
        metadata_columns = {
            _HASH_COLUMN: xxhash64(*self.keys),
            _BATCH_COLUMN: lit(batch.number).cast("long"),
        }
        return self.table.matching(
            self.table.add(upserts.withColumns(metadata_columns), batch)
        )


def apply_deltas_to_totals(
    totals: Table,
    changes: DataFrame,
    batch: BatchId,
    group_by: Mapping[str, Column],
    measures: Mapping[str, Column],
) -> None:
    """Idempotently apply signed changes to each group's stored sums and `repo_count`, dropping empty groups."""
    measures = {"repo_count": lit(1), **measures}
    amounts = changes.select(
        *(value.alias(name) for name, value in group_by.items()),
        *((value * col(SIGN_COLUMN)).alias(name) for name, value in measures.items()),
    )
    if totals.exists():
        amounts = amounts.unionByName(totals.read())
    updated_totals = amounts.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    totals.replace(updated_totals.filter(col("repo_count") != 0), batch=batch)

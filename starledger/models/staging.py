"""Staging and deduplication of flattened snapshots.

A repository is identified by its exact `OWNER/REPO` string in the catalog. Deduplication keeps the snapshot
with the latest fetch time, breaking ties by latest arrival.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from starledger.functions.times import utc_month
from starledger.operators.ranking import first_per_key
from starledger.sources.inputs import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

ENTITY = "repository"
MONTH_COLUMN = "meta_snapshot_month"
HISTORY_KEY = (MONTH_COLUMN, "meta_owner", "meta_repo")
STAGED_COLUMNS = (MONTH_COLUMN, *SNAPSHOT_COLUMNS)

# Tie-breakers for snapshots with the same fetch time. Stored in the history table but not exposed by any model.
ARRIVAL_COLUMNS = ("source_rank", "arrival_no")
STAGED_SCHEMA = (
    f"{MONTH_COLUMN} date, {SNAPSHOT_SCHEMA}, source_rank int, arrival_no bigint"
)


def filter_valid_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Keep repository snapshots with a non-null fetch time, and add the UTC fetch month."""
    valid_df = snapshots_df.filter(
        (col("meta_entity") == ENTITY) & col("meta_fetched_at").isNotNull()
    )
    return valid_df.withColumn(MONTH_COLUMN, utc_month("meta_fetched_at"))


def stage(
    snapshots_df: DataFrame, arrival_col: str = "snapshot_id", source_rank: int = 0
) -> DataFrame:
    """Project valid snapshots onto the staged schema, without deduplicating.

    `arrival_col` names a column that increases in arrival order. When independently numbered sources are
    combined, all rows from the source with the higher `source_rank` are treated as arriving later.
    """
    return filter_valid_snapshots(snapshots_df).selectExpr(
        *STAGED_COLUMNS,
        f"{source_rank:d} AS source_rank",
        f"`{arrival_col}` AS arrival_no",
    )


def get_latest_per_key(staged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version per key. Spark sorts by the keys, so list the most selective first."""
    return first_per_key(
        staged_df, keys, [desc(name) for name in ("meta_fetched_at", *ARRIVAL_COLUMNS)]
    )


def deduplicate_history(staged_df: DataFrame) -> DataFrame:
    """Deduplicate the history to the latest version per month, owner and repository."""
    return get_latest_per_key(staged_df, ["meta_repo", "meta_owner", MONTH_COLUMN])


def get_latest_per_repository(staged_df: DataFrame) -> DataFrame:
    """Return the current state: the latest snapshot of every repository ever fetched."""
    return get_latest_per_key(staged_df, ["meta_full_name"])


def get_latest_per_month(staged_df: DataFrame) -> DataFrame:
    """Return the latest snapshot per repository and fetch month."""
    return get_latest_per_key(staged_df, ["meta_full_name", MONTH_COLUMN])


def drop_arrival_columns(staged_df: DataFrame) -> DataFrame:
    """Drop the tie-breaker columns after deduplication."""
    return staged_df.drop(*ARRIVAL_COLUMNS)

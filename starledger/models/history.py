"""Persisted tables for the snapshot history and the current state."""

from collections import Counter
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from starledger.functions.times import utc_date
from starledger.models import staging
from starledger.sources.commits import Commit
from starledger.sources.inputs import SNAPSHOT_SCHEMA
from starledger.sources.scratch import set_aside
from starledger.sources.tables import Table


def get_high_water_mark(staged_df: DataFrame) -> int:
    """Return the latest fetch time in microseconds since the epoch, or 0 if there are no rows."""
    return staged_df.agg(unix_micros(F.max("meta_fetched_at"))).first()[0] or 0


def filter_fetched_after(staged_df: DataFrame, high_water_mark: int) -> DataFrame:
    """Return the snapshots fetched strictly after the high-water mark."""
    return staged_df.filter(
        col("meta_fetched_at") > timestamp_micros(lit(high_water_mark))
    )


class SnapshotHistory(Table):
    """Staged snapshots partitioned by fetch month. Loads are append-only, and versions are deduplicated on read."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            schema=staging.STAGED_SCHEMA,
            partition_by=staging.MONTH_COLUMN,
            sort_by=["meta_full_name"],
        )

    def resolved(self) -> DataFrame:
        """Return the deduplicated history: the latest snapshot per month and repository."""
        head = self.log.head()
        clean_folders, dirty_folders = self._settled_and_contested(head)
        df = self._read(head, clean_folders)
        return (
            df.unionByName(staging.deduplicate_history(self._read(head, dirty_folders)))
            if dirty_folders
            else df
        )

    def load(self, staged_df: DataFrame) -> None:
        """Append all snapshots on the initial load, and afterwards only those newer than the high-water mark.

        The high-water mark is global, so reloading the same files is idempotent, but a snapshot that arrives after
        a newer one was loaded is dropped. `find_late_snapshots` reports these rows. The monthly refresh and the
        streaming load avoid this data loss by tracking which files they have processed.
        """
        if self.exists():
            staged_df = filter_fetched_after(
                staged_df, get_high_water_mark(self.read_last_partition())
            )
        self.add(staged_df)

    def add(self, staged_df: DataFrame, **metadata: object) -> None:
        """Append snapshots regardless of fetch time. The caller must pass only snapshots not loaded before."""
        self.append(
            staging.deduplicate_history(staged_df),
            resolved_in=self._resolved_with_next(),
            **metadata,
        )

    def compact(self) -> Commit:
        """Rewrite the partitions that may contain duplicates, and return a fully deduplicated commit."""
        head = self.log.head()
        clean_folders, dirty_folders = self._settled_and_contested(head)
        if not dirty_folders:
            return head
        deduplicated_df = staging.deduplicate_history(self._read(head, dirty_folders))
        return self.replace(
            deduplicated_df, keep=clean_folders, resolved_in=self._resolved_with_next()
        )

    def _resolved_with_next(self) -> list[int]:
        head = self.log.head()
        return [*head.notes.get("resolved_in", ()), head.number + 1]

    def _settled_and_contested(self, commit: Commit) -> tuple[list[str], list[str]]:
        """Split a commit's folders into clean ones and dirty ones, which may contain duplicates.

        A partition is clean if a single deduplicated write produced all of it. It can then be read without a shuffle.
        """
        writes_per_partition = Counter(dirname(folder) for folder in commit.folders)
        clean_folders = [
            folder
            for folder in commit.folders
            if writes_per_partition[dirname(folder)] == 1
            and self.written_in(folder) in commit.notes.get("resolved_in", ())
        ]
        return clean_folders, sorted(set(commit.folders).difference(clean_folders))


class CurrentState(Table):
    """The latest snapshot of each repository, maintained incrementally without rereading the history."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, schema=f"{staging.MONTH_COLUMN} date, {SNAPSHOT_SCHEMA}"
        )

    def merge(self, staged_df: DataFrame) -> DataFrame:
        """Upsert each snapshot that is at least as recent as the stored one. Rows are never deleted.

        Returns `meta_full_name` and `change_kind` ('inserted' or 'updated') for the upserted rows.
        """
        stored_df = self.read()
        stored_times_df = stored_df.select(
            "meta_full_name", col("meta_fetched_at").alias("stored_at")
        )
        stored_at = col("stored_at")
        changes_df = set_aside(
            staging.get_latest_per_repository(staged_df)
            .join(stored_times_df, "meta_full_name", "left")
            .filter(stored_at.isNull() | (col("meta_fetched_at") >= stored_at))
            .withColumn(
                "change_kind", when(stored_at.isNull(), "inserted").otherwise("updated")
            )
        )
        unchanged_df = stored_df.join(changes_df, "meta_full_name", "left_anti")
        self.replace(
            changes_df.selectExpr(*staging.STAGED_COLUMNS).unionByName(unchanged_df)
        )
        return changes_df.select("meta_full_name", "change_kind")


def find_late_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the late-arriving snapshots that an incremental load after each UTC day would drop.

    `cursor_at` is that load's high-water mark. `changes_history` flags the snapshots that would have been the
    latest version for their month.
    """
    valid_df = staging.filter_valid_snapshots(snapshots_df).withColumn(
        "day", utc_date("landed_at")
    )
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    high_water_mark = coalesce(
        F.max("newest").over(prior_days_window), timestamp_seconds(lit(0))
    )
    # One row per calendar day, regardless of the number of snapshots.
    daily_max_df = valid_df.groupBy("day").agg(F.max("meta_fetched_at").alias("newest"))
    high_water_marks_df = daily_max_df.select("day", high_water_mark.alias("cursor_at"))
    latest_df = staging.get_latest_per_month(staging.stage(snapshots_df)).select(
        col("arrival_no").alias("snapshot_id"), lit(True).alias("changes_history")
    )
    return (
        valid_df.join(broadcast(high_water_marks_df), "day")
        .filter(col("meta_fetched_at") <= col("cursor_at"))
        .select(
            "snapshot_id", "meta_full_name", "meta_fetched_at", "landed_at", "cursor_at"
        )
        .distinct()
        .join(latest_df, "snapshot_id", "left")
        .fillna({"changes_history": False})
    )

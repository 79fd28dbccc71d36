"""Storage for all models of a run, replaced atomically as a set."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starledger.functions import total
from starledger.models import lineup
from starledger.models.history import SnapshotHistory
from starledger.models.lineup import Models
from starledger.models.staging import (
    HISTORY_KEY,
    MONTH_COLUMN,
    STAGED_COLUMNS,
    get_latest_per_repository,
    drop_arrival_columns,
)
from starledger.operators.aggregates import union_by_name
from starledger.session import run_concurrently
from starledger.sources.inputs import create_literal_df
from starledger.sources.tables import DraftBuild, Table, TableSet


class Warehouse(TableSet):
    """The 14 model tables. Builds are atomic: a failed or interrupted build leaves the previous one in place."""

    def build(self, staged_df: DataFrame, as_of: date) -> Models:
        """Build and persist every model from staged snapshots, and return them by name."""
        models = lineup.build_history_models(staged_df)
        history_df = (
            models["staged_history"]
            .hint("rebalance", MONTH_COLUMN)
            .sortWithinPartitions(*HISTORY_KEY)
        )
        with self.replacing() as draft:
            self._run(
                lambda: self._store_state_and_marts(
                    draft, models["current_state"], as_of
                ),
                lambda: draft.store("repo_trend_monthly", models["repo_trend_monthly"]),
                lambda: draft.store("staged_history", history_df, [MONTH_COLUMN]),
            )
        return draft.tables

    def update(
        self, history: SnapshotHistory, as_of: date, rebuild: bool = False
    ) -> Models:
        """Build incrementally from a history table, reading only the partitions written since the last build.

        The history is linked, not copied. The current state is updated from its previous version, and the trend reuses
        the files of unchanged months. `rebuild` forces a full refresh of both, e.g. after their definitions change.
        """
        trend = Table(
            self.spark,
            self.log.root / "trend",
            partition_by="snapshot_month",
            sort_by=["repo_full_name"],
        )
        previous_trend_commit = trend.log.at(
            0 if rebuild else self.linked_commit(trend)
        )
        commit = history.compact()
        base_version = (
            self.linked_commit(history) if previous_trend_commit.number else 0
        )
        changed_df = history.read_added(commit, since=base_version)
        changed_months = set(
            map(
                history.partition_of,
                set(commit.folders) - set(history.log.at(base_version).folders),
            )
        )
        models = lineup.build_history_models(changed_df)
        current_df = models["current_state"]
        if base_version:
            # Existing rows have null arrival columns, so incoming rows take precedence on ties.
            current_df = drop_arrival_columns(
                get_latest_per_repository(
                    union_by_name([changed_df, self.tables()["current_state"]])
                )
            )

        def store_trend() -> None:
            trend_df = models["repo_trend_monthly"]
            trend_commit = previous_trend_commit
            if changed_months or not base_version:
                trend_commit = trend.replace_partitions(
                    trend_df, changed_months, previous_trend_commit
                )
            draft.link("repo_trend_monthly", trend, trend_commit, trend_df.columns)

        with self.replacing() as draft:
            draft.link("staged_history", history, commit, STAGED_COLUMNS)
            self._run(
                lambda: self._store_state_and_marts(draft, current_df, as_of),
                store_trend,
            )
        return draft.tables

    def _store_state_and_marts(
        self, draft: DraftBuild, current_df: DataFrame, as_of: date
    ) -> None:
        """Persist the current state and build all marts from the stored table, so it is computed only once."""
        draft.store("current_state", current_df)
        run_concurrently(
            self.spark,
            lambda build_fn: draft.store_all(
                build_fn(draft.tables["current_state"], as_of)
            ),
            (lineup.ranking_models, lineup.summary_models, lineup.detail_models),
        )
        draft.store_all(lineup.build_published_summaries(draft.tables))

    def _run(self, *steps: Callable[[], object]) -> None:
        run_concurrently(self.spark, lambda step: step(), steps)


def register_views(models: Models, prefix: str = "") -> None:
    """Register each model as a Spark SQL temporary view."""
    for name, df in models.items():
        df.createOrReplaceTempView(prefix + name)


def describe(tables: Models, name_col: str) -> DataFrame:
    """Return each table's row count and star and fork totals, keyed by `name_col`, as a quick reconciliation check."""

    def select_metrics(name: str, df: DataFrame) -> DataFrame:
        is_summary = "total_stars" in df.columns
        stars_col, forks_col = (
            ("total_stars", "total_forks")
            if is_summary
            else ("stargazers_count", "forks_count")
        )
        return df.select(lit(name), lit(1), stars_col, forks_col).toDF(
            name_col, "row", "stars", "forks"
        )

    spark = next(iter(tables.values())).sparkSession
    table_names_df = create_literal_df(
        spark, ({name_col: name} for name in tables), f"{name_col} string"
    )
    return (
        union_by_name(
            [table_names_df, *(select_metrics(name, df) for name, df in tables.items())]
        )
        .groupBy(name_col)
        .agg(
            count("row").alias("row_count"),
            total("stars").alias("total_stars"),
            total("forks").alias("total_forks"),
        )
    )

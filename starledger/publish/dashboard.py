"""Dashboard panels computed solely from the published datasets."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from starledger.functions import parse_sort_order, total
from starledger.operators.aggregates import combine_into_single_row, union_by_name
from starledger.operators.ranking import top_n
from starledger.publish.build_log import compute_freshness
from starledger.publish.datasets import Datasets
from starledger.publish.site import Build
from starledger.session import run_concurrently
from starledger.sources.tables import TableSet

# Source column for each total. These are point-in-time counts, additive across repositories but not across months.
TOTAL_SOURCE_COLUMNS = {
    "total_stars": "stargazers_count",
    "total_forks": "forks_count",
    "total_watchers": "watchers_count",
    "total_open_issues": "open_issues_count",
}


def monthly_totals(trend: DataFrame) -> DataFrame:
    """Aggregate portfolio totals by month over the repositories fetched in that month."""
    return trend.groupBy("snapshot_month").agg(
        *(
            F.sum(source_col).alias(name)
            for name, source_col in TOTAL_SOURCE_COLUMNS.items()
        )
    )


@dataclass(frozen=True)
class Panel:
    """A table or chart showing the first `limit` rows of a dataset, or all rows of a small `summary` aggregate."""

    dataset: str
    label: str
    order: tuple[str, ...]
    limit: int | None = None
    columns: str = "*"
    summary: Callable[[DataFrame], DataFrame] | None = None

    def rows(self, df: DataFrame) -> DataFrame:
        """Return the panel's rows in sort order."""
        sorted_df = self._shown(df).orderBy(*parse_sort_order(self.order))
        return sorted_df if self.limit is None else sorted_df.limit(self.limit)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Return the panel's rows with a `row_no` column that preserves their order in storage."""
        panel_df = self._shown(df)
        sort_cols = parse_sort_order(self.order)
        if self.limit is None:
            return panel_df.withColumn(
                "row_no", row_number().over(Window.orderBy(*sort_cols))
            )
        return top_n(panel_df, sort_cols, self.limit, "row_no")

    def _shown(self, df: DataFrame) -> DataFrame:
        return (self.summary(df) if self.summary else df).select(*self.columns.split())


PANELS = {
    "site_kpis": Panel("site_kpis", "snapshot_date", ("-snapshot_date",), 1),
    "monthly_totals": Panel(
        "repo_trend_monthly",
        "snapshot_month",
        ("snapshot_month",),
        summary=monthly_totals,
    ),
    "overview_repos": Panel(
        "repo_top",
        "repo_full_name",
        ("popularity_rank",),
        15,
        """popularity_rank repo_full_name primary_language stargazers_count forks_count watchers_count
        repo_popularity_score""",
    ),
    "top_repos_by_rank": Panel(
        "repo_top",
        "repo_full_name",
        ("popularity_rank",),
        50,
        """popularity_rank repo_full_name owner_login repo_url primary_language stargazers_count forks_count
        watchers_count repo_popularity_score is_archived is_fork""",
    ),
    "top_repos_by_stars": Panel(
        "repo_top",
        "repo_full_name",
        ("-stargazers_count", "repo_full_name"),
        15,
        "repo_full_name stargazers_count",
    ),
    "top_languages": Panel(
        "language_summary",
        "language",
        ("-total_stars", "-repo_count", "language"),
        25,
        "language repo_count total_stars avg_stars median_stars total_forks stale_repo_count",
    ),
    "top_owners": Panel(
        "owner_summary",
        "owner_group",
        ("-total_stars", "-repo_count", "owner_group"),
        30,
        """owner_group repo_count total_stars avg_stars total_forks total_watchers active_repo_count
        archived_repo_count language_count""",
    ),
    "top_topics": Panel(
        "topic_summary",
        "topic",
        ("-total_stars", "-repo_uniq_count", "topic"),
        30,
        "topic repo_count repo_uniq_count total_stars avg_stars median_stars total_forks total_watchers",
    ),
    "recent_trends": Panel(
        "repo_trend_monthly",
        "repo_full_name",
        ("-snapshot_month", "repo_full_name"),
        100,
        """snapshot_month repo_full_name primary_language stargazers_count forks_count watchers_count
        open_issues_count repo_popularity_score""",
    ),
}


def build_kpi_cards(current_df: DataFrame, freshness_df: DataFrame) -> DataFrame:
    """Return the overview KPIs as a single row: portfolio totals and the age of the latest parseable build."""
    totals_df = current_df.agg(
        count("*").alias("repo_count"),
        total("stargazers_count").alias("total_stars"),
        total("forks_count").alias("total_forks"),
    )
    latest_build_df = (
        freshness_df.select("build_no", "days_since_snapshot", "is_fresh")
        .orderBy(desc("build_no"))
        .limit(1)
    )
    return combine_into_single_row(totals_df, latest_build_df).fillna(
        {"is_fresh": False}
    )


class Dashboard(TableSet):
    """Materialized tables for every panel, plus the freshness of the source build."""

    def build(
        self, published_build: Build, datasets: Datasets, now: datetime
    ) -> dict[str, DataFrame]:
        """Materialize all panels from a build's files. Fails on a missing dataset or an unparseable value."""

        def materialize_panels(dataset_name: str) -> None:
            dataset_df = published_build.read(datasets[dataset_name])
            panel_names = [
                name for name in PANELS if PANELS[name].dataset == dataset_name
            ]
            run_concurrently(
                self.spark,
                lambda name: staging.store(name, PANELS[name].numbered(dataset_df)),
                panel_names,
            )

        with self.replacing() as staging:
            run_concurrently(self.spark, materialize_panels, datasets)
            staging.store(
                "site_freshness",
                compute_freshness(published_build.documents(), now).drop("build_no"),
            )
        return self.tables()


def summarize_panels(panel_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the label and star count of every row across all materialized panels."""
    return union_by_name(
        panel_dfs[name].select(
            lit(name).alias("panel"),
            "row_no",
            col(panel.label).cast("string").alias("label"),
            col(
                "total_stars"
                if "total_stars" in panel_dfs[name].columns
                else "stargazers_count"
            ).alias("stars"),
        )
        for name, panel in PANELS.items()
    )

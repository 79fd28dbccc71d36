"""The monthly refresh pipeline, from search results to published datasets."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.ingest.catalog import Catalog
from starledger.ingest.discovery import DiscoveryRun, discover
from starledger.ingest.documents import (
    FILE_KEY,
    SOURCE_RANK_LANDING,
    stage_documents,
    stage_files,
    filter_unprocessed_files,
)
from starledger.ingest.fetch import FetchRun, fetch
from starledger.ingest.landing import LandingZone
from starledger.models.history import SnapshotHistory
from starledger.models.warehouse import Warehouse
from starledger.plans.release import ReleaseResult, release
from starledger.plans.standard import STANDARD_DATASETS, STANDARD_RULES
from starledger.publish.dashboard import Dashboard
from starledger.publish.datasets import Datasets
from starledger.publish.site import Limits, Site
from starledger.quality.rules import Rule
from starledger.sources.tables import SideTable


@dataclass(frozen=True)
class Inputs:
    """Input tables for a refresh.

    `catalog_urls` is the current manually maintained URL list. If it is omitted, the stored catalog is used.
    """

    fetch_responses: DataFrame
    catalog_urls: DataFrame | None = None
    search_pages: DataFrame | None = None
    snapshot_files: DataFrame | None = None


@dataclass(frozen=True)
class RefreshResult:
    """The result of each stage of a refresh."""

    discovery: DiscoveryRun | None
    fetch: FetchRun
    release: ReleaseResult


class Portfolio:
    """All tables and published outputs for one set of repositories, stored under a single root path."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        datasets: Datasets = STANDARD_DATASETS,
        rules: Sequence[Rule] = STANDARD_RULES,
        limits: Limits | None = None,
    ):
        self.rules = rules
        self.catalog = Catalog(spark, f"{root}/catalog")
        self.landing = LandingZone(spark, f"{root}/landing")
        self.history = SnapshotHistory(spark, f"{root}/history")
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.site = Site(spark, f"{root}/site", datasets, limits)
        self.dashboard = Dashboard(spark, f"{root}/dashboard")
        self._loaded_files = SideTable(
            self.history, "loaded_files", "file_id bigint, file_path string"
        )

    def load(self, snapshot_files: DataFrame | None = None) -> None:
        """Incrementally load unprocessed landing zone documents and snapshot files, regardless of fetch time."""
        head = self.history.log.head()
        documents, bookmark = self.landing.documents_since(
            head.notes.get("landing_bookmark", 0)
        )
        staged_df = stage_documents(documents, "load_no", SOURCE_RANK_LANDING)
        commit_metadata = {}
        if snapshot_files is not None:
            new_files = (
                filter_unprocessed_files(snapshot_files, self._loaded_files.read())
                if head.number
                else snapshot_files
            )
            staged_df = staged_df.unionByName(stage_files(new_files))
            commit_metadata = self._loaded_files.stage(new_files.select(*FILE_KEY))
        self.history.add(staged_df, landing_bookmark=bookmark, **commit_metadata)

    def refresh(
        self,
        inputs: Inputs,
        *,
        host: str,
        run_date: date,
        as_of: date,
        skip_discovery: bool = False,
        skip_export: bool = False,
    ) -> RefreshResult:
        """Run the discover, fetch, load, build, test and publish stages.

        Every stage is atomic and idempotent, adding only missing data. A run interrupted at any point can be
        restarted and reaches the same state as an uninterrupted run.
        """
        if inputs.catalog_urls is not None:
            self.catalog.follow(inputs.catalog_urls)
        discovery_run = None
        if inputs.search_pages is not None and not skip_discovery:
            discovery_run = discover(inputs.search_pages, self.catalog)
        fetch_run = fetch(
            self.catalog.lines(),
            inputs.fetch_responses,
            self.landing,
            landed_files=inputs.snapshot_files,
            run_date=run_date,
            host=host,
        )
        self.load(inputs.snapshot_files)
        models = self.warehouse.update(self.history, as_of)
        release_result = release(
            models,
            None if skip_export else self.site,
            self.rules,
            run_date=run_date,
            as_of=as_of,
        )
        return RefreshResult(discovery_run, fetch_run, release_result)

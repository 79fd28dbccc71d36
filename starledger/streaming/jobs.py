"""Structured Streaming jobs. Each stores its tables and checkpoint under one root directory and resumes from it."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    max_by,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.metrics import language_or_unknown
from starledger.functions.times import epoch_hours, run_month
from starledger.ingest import discovery, fetch
from starledger.ingest.catalog import Catalog, clean_lines
from starledger.ingest.documents import stage_files
from starledger.ingest.landing import FETCH_ORDER, SNAPSHOT_KEY, LandingZone
from starledger.models.history import SnapshotHistory
from starledger.models.staging import MONTH_COLUMN, filter_valid_snapshots
from starledger.models.summaries import summarize_star_histogram
from starledger.operators.ranking import first_per_key
from starledger.publish.dashboard import TOTAL_SOURCE_COLUMNS
from starledger.sources.commits import BatchId
from starledger.sources.scratch import Workspace
from starledger.sources.tables import BucketedTable, Table
from starledger.streaming.winners import (
    UpsertLog,
    apply_deltas_to_totals,
    get_top_row_per_key,
)

_VERSION_ORDER = ("meta_fetched_at", "snapshot_id")

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for a streaming transformation with a `foreachBatch` sink.

    Spark may replay the last micro-batch after a restart, so `on_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval such as '5 minutes', it stops once caught up."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            self.on_batch(
                batch_df,
                BatchId(
                    self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_number,
                ),
            )

        writer = (
            self.plan(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def run(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation."""

    @abstractmethod
    def on_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. Requires at least one committed micro-batch."""


class LoadHistory(StreamJob):
    """Appends each landed snapshot file to the history once. No high-water mark is used, so late files are loaded."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.history = SnapshotHistory(spark, f"{root}/history")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stage_files(stream_df)

    def on_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.history.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.history.read()


class TrackCurrentState(StreamJob):
    """Maintains the latest flattened snapshot of each repository, preserving the stream's columns.

    The state store holds each repository's latest snapshot, so a micro-batch appends only the updated repositories
    without reading the table. Rows are deduplicated on read; `compact` drops the superseded versions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.current = Table(spark, f"{root}/current")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        snapshots_df = filter_valid_snapshots(stream_df)
        latest_snapshot = max_by(
            struct(*snapshots_df.columns), struct("meta_fetched_at", "snapshot_id")
        )
        return (
            snapshots_df.groupBy("meta_full_name")
            .agg(latest_snapshot.alias("newest"))
            .select("newest.*")
        )

    def on_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.current.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return first_per_key(
            self.current.read(),
            ["meta_full_name"],
            [desc("meta_fetched_at"), desc("snapshot_id")],
        )

    def compact(self) -> None:
        """Rewrite the table with only the latest row per repository. Call this between runs."""
        self.current.replace(self.result())


class TrackLatestPerKey(StreamJob):
    """Base class for jobs that track selected `columns` of the latest snapshot per key.

    State grows with key cardinality and would exceed the heap, so RocksDB is used unless the session configures a
    state store provider.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        columns: Sequence[str],
    ):
        super().__init__(spark, root)
        self.winners = UpsertLog(spark, f"{root}/winners", keys)
        self._columns = columns

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        conf = stream_df.sparkSession.conf
        if conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return super().start(stream_df, every)
        # The query copies the session config at startup, so the override can be unset right afterwards.
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return super().start(stream_df, every)
        finally:
            conf.unset(_STATE_STORE_PROVIDER_KEY)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        keys = self.winners.keys
        return get_top_row_per_key(
            filter_valid_snapshots(stream_df).select(
                *keys, *_VERSION_ORDER, *self._columns
            ),
            keys,
            _VERSION_ORDER,
        )

    def compact(self) -> None:
        """Drop upsert log entries that no micro-batch will need again. Call this between runs."""
        self.winners.compact()


class TrackMonthlyTotals(TrackLatestPerKey):
    """Maintains monthly portfolio totals. A newer snapshot replaces its repository's contribution for that month."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            ["meta_full_name", MONTH_COLUMN],
            list(TOTAL_SOURCE_COLUMNS.values()),
        )
        self.totals = Table(spark, f"{root}/totals")

    def on_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        measures = {
            name: col(source_col) for name, source_col in TOTAL_SOURCE_COLUMNS.items()
        }
        apply_deltas_to_totals(
            self.totals,
            self.winners.changes(batch_df, batch_id),
            batch_id,
            {"snapshot_month": col(MONTH_COLUMN)},
            measures,
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class TrackLanguageSummary(TrackLatestPerKey):
    """Maintains the language summary, using a star count histogram to keep the median exact under upserts."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            ["meta_full_name"],
            ["language", "stargazers_count", "forks_count", "archived"],
        )
        self.histogram = Table(spark, f"{root}/histogram")
        self.summary = Table(spark, f"{root}/summary")

    def on_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        group_keys = {
            "language": language_or_unknown(),
            "stargazers_count": col("stargazers_count"),
        }
        measures = {
            "total_forks": col("forks_count"),
            "archived_repo_count": col("archived").cast("int"),
        }
        apply_deltas_to_totals(
            self.histogram,
            self.winners.changes(batch_df, batch_id),
            batch_id,
            group_keys,
            measures,
        )
        self.summary.replace(
            summarize_star_histogram(self.histogram.read(), "language")
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class LandResponses(StreamJob):
    """Writes the earliest successful response per run month and repository to the landing zone.

    Responses are deduplicated across micro-batches against a log of fetch timestamps and IDs.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.landing = LandingZone(spark, f"{root}/landing")
        self.winners = UpsertLog(spark, f"{root}/winners", SNAPSHOT_KEY)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return fetch.filter_successful_responses(stream_df).withColumn(
            "run_month", run_month("run_date")
        )

    def on_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with Workspace(self.spark) as workspace:
            earliest_df = workspace.keep(
                first_per_key(batch_df, SNAPSHOT_KEY, FETCH_ORDER)
            )
            self.landing.land(
                self.winners.new_firsts(earliest_df, batch_id, FETCH_ORDER), batch_id
            )

    def result(self) -> DataFrame:
        return self.landing.first_fetches()


class ExtendCatalog(StreamJob):
    """Adds URLs from search pages to the catalog. Out-of-order pages are buffered until all earlier pages arrive.

    Pages, URL occurrences and known URLs are hash-partitioned into `buckets` buckets, so each micro-batch reads only
    the buckets for its own keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        curated_urls_df: DataFrame,
        buckets: int = 16,
    ):
        super().__init__(spark, root)
        self.hand_kept = curated_urls_df
        self.catalog = Catalog(spark, f"{root}/catalog")
        occurrence_schema = "search_id bigint, page_no bigint, item_no int, url string"
        page_schema = "search_id bigint, page_no bigint, urls array<string>"
        self.pages = BucketedTable(
            spark, f"{root}/pages", page_schema, "search_id", buckets
        )
        self.sightings = BucketedTable(
            spark, f"{root}/sightings", occurrence_schema, "search_id", buckets
        )
        self.known = BucketedTable(
            spark, f"{root}/known", occurrence_schema, "url", buckets
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("search_id", "page_no", "status_code", "body")

    def on_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if not self.known.exists():
            self.catalog.follow(self.hand_kept)
            self.known.add(clean_lines(self.hand_kept).select("url"))
        new_pages_df = self.pages.add(
            discovery.parse_pages(batch_df).select("search_id", "page_no", "urls"),
            batch_id,
        )
        result_urls_df = discovery.extract_result_urls(
            self.pages.matching(new_pages_df).distinct()
        )
        unprocessed_df = result_urls_df.join(
            self.sightings.matching(new_pages_df),
            list(discovery.RESULT_POSITION_COLUMNS),
            "left_anti",
        )
        occurrences_df = self.sightings.add(unprocessed_df, batch_id)
        new_urls_df = discovery.get_first_occurrences(occurrences_df).join(
            self.known.matching(occurrences_df), "url", "left_anti"
        )
        self.catalog.append(
            self.known.add(new_urls_df, batch_id),
            discovery.RESULT_POSITION_COLUMNS,
            batch_id,
        )

    def result(self) -> DataFrame:
        url_stats_df = (
            self.sightings.read()
            .groupBy("url")
            .agg(
                F.min("search_id").alias("first_search_id"),
                count_distinct("search_id").alias("search_count"),
            )
        )
        return (
            discovery.flag_new_urls(url_stats_df, clean_lines(self.hand_kept))
            .filter("is_new")
            .drop("is_new")
        )


class WatchFetches(StreamJob):
    """Counts deduplicated responses by outcome and UTC fetch hour, however late a response or duplicate arrives.

    The state store holds the seen response IDs and the counts. The result has only one row per hour, so each
    micro-batch overwrites it in full.
    """

    output_mode = "complete"
    outcomes = ("ok", "refused", "not_found", "no_answer", "other_failure")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = Table(spark, f"{root}/hours")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        status = col("status_code")
        outcome = (
            when(col("is_ok"), "ok")
            .when(status.isin(403, 429), "refused")
            .when(status == 404, "not_found")
            .when(status.isNull(), "no_answer")
            .otherwise("other_failure")
        )
        hour_start = timestamp_seconds(epoch_hours("fetched_at") * 3600)
        outcome_counts = (
            count_if(col("outcome") == name).alias(f"{name}_count")
            for name in self.outcomes
        )
        return (
            fetch.flag_successful_responses(stream_df)
            .select(
                "response_id", hour_start.alias("hour_start"), outcome.alias("outcome")
            )
            .dropDuplicates(["response_id"])
            .groupBy("hour_start")
            .agg(count("*").alias("request_count"), *outcome_counts)
        )

    def on_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.hours.replace(batch_df)

    def result(self) -> DataFrame:
        request_count = col("request_count")
        return self.hours.read().withColumn(
            "failure_rate", (request_count - col("ok_count")) / request_count
        )

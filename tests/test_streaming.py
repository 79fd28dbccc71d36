"""Test that streaming jobs match the batch result for any arrival order, including after mid-batch failures."""

import os
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starledger.functions.times import truncate_to_seconds
from starledger.plain_sql import load_sql
from starledger.sources.inputs import read_input
from starledger.streaming import jobs
from starledger.streaming.sources import (
    forward_snapshot_folder,
    replay_table,
    read_table_stream,
)
from tests.builders import (
    to_arrow_table,
    at,
    catalog,
    make_df,
    page,
    read_rows,
    response,
    snapshot,
    make_snapshot_file,
    url,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    sql_connection,
    values,
)


class Inbox:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / "inbox", table
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(self.folder), table)

    def deliver(self, rows, days_old=0):
        temp_path = self.folder / ".arriving"
        pq.write_table(to_arrow_table(rows, self.table), temp_path)
        os.utime(temp_path, (time.time() - days_old * 86_400,) * 2)
        temp_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")
        return self.stream


def fail_before_next_checkpoint_commit(job, stream, monkeypatch):
    """Run the job and fail after a micro-batch is fully written, before Spark commits it to the checkpoint."""
    on_batch = job.on_batch

    def write_batch_then_fail(batch_df, batch_id):
        on_batch(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(job, "on_batch", write_batch_then_fail)
        job.run(stream)


@pytest.mark.parametrize(
    ("name", "kind", "table", "last_written"),
    [
        ("stream_incremental_load", jobs.LoadHistory, "snapshot_files", "history"),
        ("stream_current_state", jobs.TrackCurrentState, "repo_snapshots", "current"),
        ("stream_monthly_totals", jobs.TrackMonthlyTotals, "repo_snapshots", "totals"),
        (
            "stream_language_summary",
            jobs.TrackLanguageSummary,
            "repo_snapshots",
            "summary",
        ),
        ("stream_land_responses", jobs.LandResponses, "fetch_responses", "landing"),
        ("stream_catalog_discovery", jobs.ExtendCatalog, "search_pages", "catalog"),
        ("stream_fetch_failures", jobs.WatchFetches, "fetch_responses", "hours"),
    ],
)
def test_matches_batch_result_with_out_of_order_input_and_restarts(
    spark, data_dir, tmp_path, monkeypatch, stopped_at, name, kind, table, last_written
):
    def create_job():
        extra_args = (
            [read_input(spark, data_dir, "catalog_urls")]
            if kind is jobs.ExtendCatalog
            else []
        )
        return kind(spark, f"{tmp_path}/job", *extra_args)

    rows = read_rows(data_dir, table)
    random.Random(7).shuffle(rows)
    inbox = Inbox(spark, tmp_path, table)
    create_job().run(inbox.deliver(rows[::2]))
    with stopped_at(last_written):
        create_job().run(inbox.deliver(rows[1::2]))
    fail_before_next_checkpoint_commit(create_job(), inbox.stream, monkeypatch)
    job = create_job()
    result_df = job.run(inbox.stream).withColumnRenamed("arrival_no", "file_id")

    expected = sql_connection(data_dir).sql(load_sql(name)).to_arrow_table()
    if kind is jobs.LandResponses:
        result_df = result_df.withColumn(
            "fetched_at", truncate_to_seconds("fetched_at")
        )
        assert (
            job.landing.documents()
            .groupBy("response_id")
            .count()
            .where("count > 1")
            .isEmpty()
        )
        assert job.landing.table.read().count() == job.landing.receipts().count()
    if kind is jobs.ExtendCatalog:
        added_df = job.catalog.lines().where(
            col("line_no") > job.catalog.hand_kept_size()
        )
        assert sorted(values(added_df.select("url"))) == sorted(
            expected["url"].to_pylist()
        )
    assert_same_rows(result_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(("bytes_per_batch", "batches"), [(2**30, 1), (1, 5)])
def test_replays_multi_file_table_in_place(
    spark, small_dir, tmp_path, bytes_per_batch, batches
):
    read_input(spark, small_dir, "repo_snapshots").repartition(5).write.parquet(
        f"{tmp_path}/repo_snapshots.parquet"
    )
    job = jobs.TrackMonthlyTotals(spark, f"{tmp_path}/job")
    result_df = job.run(
        replay_table(spark, str(tmp_path), "repo_snapshots", bytes_per_batch)
    )
    assert_matches_sql(
        result_df, sql_connection(small_dir), load_sql("stream_monthly_totals")
    )
    assert job.totals.log.head().number == batches


def test_language_change_removes_empty_group(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "repo_snapshots")
    job = jobs.TrackLanguageSummary(spark, f"{tmp_path}/job")
    first_batch = [
        snapshot("a/a", "2026-03-01", 5, language="Go"),
        snapshot("a/b", "2026-03-01", 1),
    ]
    second_batch = [
        snapshot("a/a", "2026-04-01", 8),
        snapshot("a/b", "2026-02-01", 99, language="Go"),
        *first_batch,
    ]
    columns = ("language", "repo_count", "median_stars")
    assert collect_sorted_rows(job.run(inbox.deliver(first_batch)), *columns) == [
        ("Go", 1, 5),
        ("Unknown", 1, 1),
    ]
    assert collect_sorted_rows(job.run(inbox.deliver(second_batch)), *columns) == [
        ("Unknown", 2, 8)
    ]


def test_running_query_picks_up_new_files(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "repo_snapshots")
    job = jobs.TrackMonthlyTotals(spark, f"{tmp_path}/job")
    query = job.start(inbox.stream, every="200 milliseconds")
    try:
        for day, stars in enumerate([5, 3], start=1):
            inbox.deliver([snapshot("a/a", f"2026-04-0{day}", stars)])
            # Wait twice: the first call can return after a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(job.result(), "repo_count", "total_stars") == [
                (1, stars)
            ]
    finally:
        query.stop()


def test_page_is_buffered_until_preceding_pages_arrive(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "search_pages")
    job = jobs.ExtendCatalog(
        spark,
        f"{tmp_path}/job",
        make_df(spark, "catalog_urls", catalog(url("a/known"))),
    )
    assert job.run(
        inbox.deliver([page(1, 2, "a/second"), page(2, 2, "a/never")])
    ).isEmpty()
    assert collect_sorted_rows(
        job.run(inbox.deliver([page(1, 1, "a/known", full=True)]))
    ) == [(url("a/second"), 1, 1)]


def test_loads_new_snapshot_files_regardless_of_modification_time(spark, tmp_path):
    job = jobs.LoadHistory(spark, f"{tmp_path}/job")
    for repo_name, fetched_at in {
        "a/new": "2026-04-20T10:00:00",
        "_x/late": "2026-01-05T10:00:00",
    }.items():
        file = make_snapshot_file(repo_name, fetched_at)
        (tmp_path / "raw" / file["file_path"]).parent.mkdir(parents=True)
        (tmp_path / "raw" / file["file_path"]).write_text(file["content"])
        os.utime(
            tmp_path / "raw" / file["file_path"], (at(fetched_at).timestamp(),) * 2
        )
        forward_snapshot_folder(spark, f"{tmp_path}/raw", f"{tmp_path}/inbox")
        job.run(read_table_stream(spark, f"{tmp_path}/inbox", "snapshot_files"))
    assert collect_sorted_rows(job.history.read(), "meta_full_name") == [
        ("_x/late",),
        ("a/new",),
    ]


def test_month_old_file_is_counted_and_updates_only_its_state_row(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "repo_snapshots")
    job = jobs.TrackLanguageSummary(spark, f"{tmp_path}/job")
    job.run(inbox.deliver([snapshot(f"a/{i}", stars=1) for i in range(50)]))
    query = job.start(inbox.deliver([snapshot("b/late", stars=100)], days_old=30))
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (state_operator.numRowsTotal, state_operator.numRowsUpdated) == (51, 1)
    assert collect_sorted_rows(job.result(), "repo_count", "total_stars") == [(51, 150)]


def test_hot_key_is_partially_aggregated_before_shuffle(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "repo_snapshots")
    job = jobs.TrackMonthlyTotals(spark, f"{tmp_path}/job")
    hot_rows = [
        snapshot("a/hot", "2026-04-02", stars) | {"snapshot_id": 2**60 + stars}
        for stars in range(3_000)
    ]
    random.Random(7).shuffle(hot_rows)
    query = job.start(
        inbox.deliver(
            [
                *hot_rows,
                snapshot("a/hot", "2026-04-01", 9),
                snapshot("a/b", "2026-04-01", 1),
            ]
        )
    )
    query.awaitTermination()
    assert collect_sorted_rows(job.result(), "repo_count", "total_stars") == [
        (2, 3_000)
    ]
    plan_node = query._jsq.streamingQuery().lastExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 2


@pytest.mark.parametrize(
    ("kind", "table", "row"),
    [
        (jobs.TrackMonthlyTotals, "repo_snapshots", snapshot),
        (jobs.TrackLanguageSummary, "repo_snapshots", snapshot),
        (jobs.LandResponses, "fetch_responses", response),
    ],
)
def test_query_avoids_python_operators_and_uses_rocksdb_state_store(
    spark, tmp_path, kind, table, row
):
    query = kind(spark, f"{tmp_path}/job").start(
        Inbox(spark, tmp_path, table).deliver([row("a/a")])
    )
    query.awaitTermination()
    assert not re.search(
        "Python|Pandas|Arrow",
        query._jsq.streamingQuery().lastExecution().executedPlan().toString(),
    )
    assert all(
        "rocksdbPutCount" in operator.customMetrics
        for operator in query.lastProgress.stateOperators
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_compaction_retains_rows_a_failed_batch_must_retract(
    spark, tmp_path, stopped_at
):
    inbox = Inbox(spark, tmp_path, "repo_snapshots")
    job = jobs.TrackMonthlyTotals(spark, f"{tmp_path}/job")
    *earlier_rows, last_row = (
        snapshot("a/a", f"2026-04-0{day}", 10**day, meta_full_name=None)
        for day in (1, 2, 3)
    )
    for row in earlier_rows:
        job.run(inbox.deliver([row]))
    with stopped_at("totals"):
        job.run(inbox.deliver([last_row]))
    job.compact()
    assert job.winners.table.read().count() == 2
    assert collect_sorted_rows(job.run(inbox.stream), "repo_count", "total_stars") == [
        (1, 1_000)
    ]


def test_lands_response_only_if_earliest_seen(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "fetch_responses")
    job = jobs.LandResponses(spark, f"{tmp_path}/job")
    for hours in ([5, 6], [5, 7], [4, 4]):
        job.run(
            inbox.deliver(
                [
                    response("a/a", f"2026-05-02T0{hour}:00", response_id=hour)
                    for hour in hours
                ]
            )
        )
    assert collect_sorted_rows(job.landing.receipts(), "response_id") == [(4,), (5,)]
    assert collect_sorted_rows(job.result(), "response_id") == [(4,)]


def test_compaction_preserves_current_rows(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "repo_snapshots")
    job = jobs.TrackCurrentState(spark, f"{tmp_path}/job")
    for day in (1, 2):
        job.run(inbox.deliver([snapshot("a/a", f"2026-04-0{day}", day)]))
    job.compact()
    assert (
        collect_sorted_rows(job.current.read(), "stargazers_count")
        == collect_sorted_rows(job.result(), "stargazers_count")
        == [(2,)]
    )

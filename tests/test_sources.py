"""Tests for transactional tables, ordered CSV output and scratch storage."""

from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    repeat,
    when,
)

from starledger.functions.csv_text import quote
from starledger.sources import csv_files
from starledger.sources.commits import BatchId, CommitLog
from starledger.sources.inputs import MAX_SETTINGS_ROWS, collect_settings
from starledger.sources.scratch import (
    Workspace,
    checkpoint_df,
    set_aside,
    get_scratch_dir,
)
from starledger.sources.tables import BucketedTable, Table, TableSet
from tests.builders import make_df
from tests.support import read_data_files, collect_sorted_rows, values


def make_numbers_df(spark, start, stop):
    return spark.range(start, stop).withColumn("tens", floor(col("id") / 10))


def test_commit_log_tracks_head_and_rejects_stale_writer(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(12):
        assert log.head().number == version
        log.commit(log.head(), [f"folder-{version}"])
    with pytest.raises(FileExistsError):
        log.commit(log.at(11), ["other"])
    assert log.head().folders == ["folder-11"]
    assert len(log.retired_folders()) == 11


def test_interrupted_append_is_not_visible_and_can_be_retried(
    spark, tmp_path, stopped_at
):
    table = Table(spark, f"{tmp_path}/table", partition_by="tens")
    table.append(make_numbers_df(spark, 0, 15))
    with stopped_at("table"):
        table.append(make_numbers_df(spark, 15, 30))
    assert table.read().count() == 15
    table.append(make_numbers_df(spark, 15, 30))
    assert sorted(values(table.read())) == list(range(30))
    assert sorted(values(table.read_last_partition())) == list(range(20, 30))


def test_replace_preserves_snapshot_isolation_for_existing_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(3))
    original_df = table.read()
    table.replace(original_df.filter("id > 0"))
    assert (original_df.count(), table.read().count()) == (3, 2)


def test_append_is_idempotent_per_stream_and_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in [
        BatchId("one", 0),
        BatchId("one", 0),
        BatchId("other", 0),
        BatchId("one", 1),
        BatchId("other", 0),
    ]:
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 3


def test_schema_evolution_does_not_rewrite_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="tens")
    table.append(make_numbers_df(spark, 9, 11).withColumn("old", lit(True)))
    original_files = read_data_files(tmp_path)
    table.append(make_numbers_df(spark, 11, 12).withColumn("new", array(lit("x"))))
    assert original_files.items() <= read_data_files(tmp_path).items()
    assert collect_sorted_rows(table.read()) == [
        (9, 0, True, None),
        (10, 1, True, None),
        (11, 1, None, ["x"]),
    ]
    with pytest.raises(TypeError, match="old is stored as boolean"):
        table.append(make_numbers_df(spark, 0, 1).withColumn("old", lit("text")))


def test_table_set_is_replaced_atomically(spark, tmp_path):
    table_set = TableSet(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table_set.tables()
    with table_set.replacing() as transaction:
        transaction.store("first", spark.range(1))
        transaction.store("second", spark.range(2))
    with pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ), table_set.replacing() as transaction:
        transaction.store("first", spark.range(5))
        transaction.store("second", spark.range(5).select((1 / col("id")).alias("id")))
    assert {name: df.count() for name, df in table_set.tables().items()} == {
        "first": 1,
        "second": 2,
    }


def test_csv_parts_are_ordered_and_independent_of_input_partitioning(
    spark, tmp_path, many_slices
):
    record_col = quote(concat(lit("line\n"), col("id").cast("string")))
    for name, num_partitions in {"one": 1, "other": 7}.items():
        df = spark.range(200).repartition(num_partitions)
        csv_files.write_ordered_csv(
            df,
            f"{tmp_path}/{name}",
            header="text",
            record=record_col,
            order=["-id"],
            part_bytes=400,
        )
    parts, other_parts = (
        list(read_data_files(tmp_path / name).values()) for name in ("one", "other")
    )
    assert parts == other_parts and len(parts) > 3
    assert all(
        part.startswith(b'text\r\n"line\n') and part.endswith(b'"\r\n')
        for part in parts
    )
    actual = collect_sorted_rows(
        csv_files.read_ordered_csv(
            spark, [f"{tmp_path}/one"], "text string", numbered=True
        )
    )
    assert actual == [
        (record_no, f"line\n{200 - record_no}") for record_no in range(1, 201)
    ]


def test_consecutive_long_rows_do_not_produce_oversized_parts(
    spark, tmp_path, many_slices
):
    record_col = repeat(lit("x"), when(col("id") < 20, 1_000).otherwise(1))
    csv_files.write_ordered_csv(
        spark.range(3_000),
        f"{tmp_path}/out",
        header="x",
        record=record_col,
        order=["id"],
        part_bytes=4_000,
    )
    assert max(map(len, read_data_files(tmp_path).values())) < 4_000 + 1_010


def test_csv_round_trip_preserves_text(spark, tmp_path):
    tokens = ["", " ", "\r", "\n", "\\", '"', ",", "#", "\t", "\0", "\ufeff", "é"]
    texts = ["".join(parts) for parts in product(tokens, repeat=3)] + ["long" * 50_000]
    df = make_df(
        spark,
        "id bigint, text string",
        [{"id": row_id, "text": text} for row_id, text in enumerate(texts)],
    )
    record_col = concat_ws(",", quote(col("text")), "id", quote(col("text")))
    csv_files.write_ordered_csv(
        df, f"{tmp_path}/out", header="a,id,b", record=record_col, order=["id"]
    )
    result_df = csv_files.read_ordered_csv(
        spark, [f"{tmp_path}/out"], "a string, id int, b string"
    ).fillna("")
    assert collect_sorted_rows(result_df, "id", "a", "b") == [
        (row_id, text, text) for row_id, text in enumerate(texts)
    ]


def test_key_lookup_uses_bucket_pruning(spark, tmp_path):
    BucketedTable(spark, str(tmp_path), "id bigint", "id", buckets=16).add(
        spark.range(500)
    )
    matched_df = BucketedTable(
        spark, str(tmp_path), "id bigint", "id", buckets=3
    ).matching(spark.range(7, 8))
    assert (
        values(matched_df) == [7]
        and len(matched_df.inputFiles()) == 1
        and len(read_data_files(tmp_path)) == 16
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    external_df = set_aside(spark.range(1))
    original_conf = {key: spark.conf.get(key) for key in Workspace.SETTINGS}
    with Workspace(spark) as workspace:
        first_df = workspace.supersede(external_df, spark.range(2))
        second_df = workspace.supersede(first_df, first_df.union(first_df))
        assert not get_table_dir(first_df).exists() and second_df.count() == 4
    assert not get_table_dir(second_df).exists() and external_df.count() == 1
    assert original_conf == {key: spark.conf.get(key) for key in original_conf}


def test_collect_settings_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_settings(spark.range(MAX_SETTINGS_ROWS + 1))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark, tmp_path):
    original_dir = get_scratch_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        assert checkpoint_df(set_aside(session.range(3))).count() == 3
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)
    assert sorted(path.name.partition("-")[0] for path in tmp_path.glob("*/*")) == [
        "rdd",
        "rows",
    ]
    assert len(list(tmp_path.iterdir())) == 1

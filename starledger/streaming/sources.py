"""Streaming sources for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from starledger.ingest.documents import read_snapshot_folder, filter_unprocessed_files
from starledger.sources.files import Folder
from starledger.sources.inputs import SCHEMAS, input_path

BYTES_PER_BATCH = 16 * 1024**3

# By default, Spark skips late-arriving files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, path: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from `path` with the schema of an input table, regardless of file age.

    Each micro-batch contains at least one file, and files are never split across batches.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an entire stored table as a stream, e.g. for a backfill."""
    # Unlike a plain path, a glob pattern can refer to either a single file or a directory.
    return read_table_stream(
        spark, input_path(data_dir, f"{{{table}}}"), table, bytes_per_batch
    )


def forward_snapshot_folder(spark: SparkSession, root: str, inbox_dir: str) -> None:
    """Append new snapshot files under `root` to `inbox_dir`, one `snapshot_files` row per file.

    Spark's file source cannot monitor `root` directly because it ignores names that start with `_` or `.`.
    """
    files = read_snapshot_folder(spark, root)
    if Folder(spark, inbox_dir).exists():
        files = filter_unprocessed_files(
            files, spark.read.schema(files.schema).parquet(inbox_dir)
        )
    files.write.parquet(inbox_dir, mode="append")

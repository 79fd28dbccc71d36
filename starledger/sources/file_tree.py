"""Recursive file reader that includes the files Spark skips: empty files and names starting with `_` or `.`."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from starledger.sources.files import Folder
from starledger.sources.inputs import create_literal_df
from starledger.sources.scratch import checkpoint_df

_ENTRY_SCHEMA = "file_path string, is_file boolean, modified_millis bigint"


def read_file_tree(spark: SparkSession, root: str, levels: int) -> DataFrame:
    """Return one row per file with its `file_path` relative to `root`, `modified_millis` and UTF-8 `content`.

    Listing runs on the executors, with a repartition after each of the first `levels` directory levels. Files are
    opened only if `content` is used. `root` can be on any file system that Arrow supports, such as S3, GCS or HDFS.
    """
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"nothing is stored at {folder.path}")
    uri = quote(folder.path, safe="/:@")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(batch["is_file"])
                for path in (
                    entry["file_path"]
                    for entry in batch.to_pylist()
                    if not entry["is_file"]
                ):
                    file_infos = fs.get_file_info(
                        FileSelector(
                            f"{base_path}/{path}".rstrip("/"), recursive=recursive
                        )
                    )
                    columns = [
                        [info.path[len(base_path) + 1 :] for info in file_infos],
                        [info.is_file for info in file_infos],
                        [(info.mtime_ns or 0) // 1_000_000 for info in file_infos],
                    ]
                    yield pa.record_batch(columns, schema=batch.schema)

        return entries_df.mapInArrow(list_entries, _ENTRY_SCHEMA).repartition(
            num_partitions, "file_path"
        )

    @arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        fs, base_path = FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes:
            with fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    entries_df = create_literal_df(
        spark, [{"file_path": "", "is_file": False}], _ENTRY_SCHEMA
    )
    for level in range(levels + 1):
        entries_df = expand_directories(entries_df, recursive=level == levels)
    files_df = checkpoint_df(entries_df.filter("is_file").drop("is_file"))
    return files_df.withColumn("content", read_content("file_path").cast("string"))

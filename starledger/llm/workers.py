"""Shared utilities for operators that run NumPy on executors."""

import io
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

import starledger
from starledger.sources.files import Folder
from starledger.sources.scratch import new_scratch_path

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the executors and cap the Arrow batch size, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    _distribute_library(spark)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a vocabulary, from any file system that Spark supports."""
    parent, _, name = str(path).rpartition("/")
    return Folder(spark, parent or ".").read_bytes(name)


def unpack_binary(
    array: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into a flat NumPy array of `dtype` values and the row offsets into it."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat values and row offsets into an Arrow binary array. The inverse of `unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most `limit`. An oversized item gets its own range."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


@cache
def _distribute_library(spark: SparkSession) -> None:
    package_dir = Path(starledger.__file__).parent
    zip_name = f"{package_dir.name}.zip"
    if not package_dir.is_dir() or any(
        path.endswith(f"/{zip_name}") for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.create_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / zip_name)

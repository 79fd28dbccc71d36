"""Scratch storage that is shared by all executors and survives executor loss."""

from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.files import Folder, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Where nothing is set, a local session gets a temporary folder. A cluster has to name a shared one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir:
            if not current_dir.startswith(Folder(spark, configured_dir) / ""):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(_get_temp_dir().name)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex[:12]}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory so later actions do not recompute it."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def set_aside(rows: DataFrame) -> DataFrame:
    """Materialize like `checkpoint_df`, but as Parquet, which enables column pruning and accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager for the intermediate tables of a multi-step job.

    Tables are deleted on release or on exit, so the job's result must be persisted elsewhere, for example with
    `set_aside`. Within the context, skew join optimization is forced and each step's shuffle files are cleaned up
    as soon as its output is written.
    """

    SETTINGS = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: list[OwnedFolder] = []
        self._folder_of: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> "Workspace":
        self._settings_before = {key: self.spark.conf.get(key) for key in self.SETTINGS}
        self._apply(self.SETTINGS)
        return self

    def __exit__(self, *_) -> None:
        self._apply(self._settings_before)
        for folder in self._folders:
            folder.remove()

    def keep(self, rows: DataFrame, compression: str = "snappy") -> DataFrame:
        """Materialize a DataFrame as Parquet in the scratch directory and read it back."""
        folder = OwnedFolder(self.spark, get_scratch_dir(self.spark))
        self._folders.append(folder)
        rows.write.parquet(folder.path, compression=compression)
        materialized_df = self.spark.read.schema(rows.schema).parquet(folder.path)
        self._folder_of[materialized_df] = folder
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete intermediate tables that are no longer needed. DataFrames not returned by `keep` are ignored."""
        for df in dfs:
            if folder := self._folder_of.pop(df, None):
                self._folders.remove(folder)
                folder.remove()

    def supersede(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, then release the previous one."""
        materialized_df = self.keep(rows)
        self.release(previous_df)
        return materialized_df

    def _apply(self, settings: dict[str, str]) -> None:
        for key, value in settings.items():
            self.spark.conf.set(key, value)


@cache
def _get_temp_dir() -> TemporaryDirectory:
    """Return a temporary directory that is created on first use and deleted at interpreter exit."""
    return TemporaryDirectory(prefix="starledger-", ignore_cleanup_errors=True)

"""Tables with atomic appends and overwrites, backed by a commit log."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import StructType

from starledger.session import run_concurrently
from starledger.sources.commits import BatchId, Commit, CommitLog
from starledger.sources.files import Folder
from starledger.sources.inputs import create_literal_df

_LOAD_COLUMN = "load"
_BUCKET_COLUMN = "bucket"


class Table:
    """A table stored under `root/[PARTITION=VALUE/]load=LABEL/`. Readers see only committed loads.

    `schema` applies until the first commit, after which the stored schema is used. Appends support schema evolution:
    they may add or omit columns, and columns missing from a file are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        schema: str | None = None,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self._initial_schema = schema
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._format = file_format

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.log.head().number > 0

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of `commit` (default: latest). Later writes do not affect the result."""
        commit = commit or self.log.head()
        return self._read(commit, commit.folders)

    def read_added(self, commit: Commit, since: int | None = None) -> DataFrame:
        """Read the rows added by `commit`, or those added after commit number `since` up to and including `commit`."""
        previous_folders = set(
            self.log.at(commit.number - 1 if since is None else since).folders
        )
        return self._read(
            commit,
            [folder for folder in commit.folders if folder not in previous_folders],
        )

    def read_last_partition(self) -> DataFrame:
        """Read the partition whose name sorts last, which is the latest one for date partitions."""
        head = self.log.head()
        last_partition = max(head.folders, default="").partition("/")[0]
        return self._read(
            head,
            [
                folder
                for folder in head.folders
                if folder.startswith(f"{last_partition}/")
            ],
        )

    def append(
        self, rows: DataFrame, batch: BatchId | None = None, **notes: Any
    ) -> Commit:
        """Append rows without rewriting existing files. Replayed micro-batches are ignored."""
        head = self.log.head()
        schema = (
            _merge_schemas(StructType.fromJson(head.notes["schema"]), rows.schema)
            if head.number
            else rows.schema
        )
        return self._store(
            head, rows, head.folders, batch, schema=schema.jsonValue(), **notes
        )

    def replace(
        self,
        rows: DataFrame,
        keep: Sequence[str] = (),
        batch: BatchId | None = None,
        **notes: Any,
    ) -> Commit:
        """Overwrite the table, retaining only the directories in `keep`. `rows` may be derived from this table."""
        return self._store(
            self.log.head(), rows, keep, batch, schema=rows.schema.jsonValue(), **notes
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        base_commit: Commit | None = None,
    ) -> Commit:
        """Overwrite the given partitions of `base_commit` (default: latest), retaining all other partitions."""
        folders = (base_commit or self.log.head()).folders
        return self.replace(
            rows,
            [
                folder
                for folder in folders
                if self.partition_of(folder) not in partitions
            ],
        )

    @staticmethod
    def partition_of(folder: str) -> str:
        """Return the partition value of a data directory as a string."""
        return folder.partition("/")[0].partition("=")[2]

    @staticmethod
    def written_in(folder: str) -> int:
        """Return the number of the commit that added a data directory."""
        return int(folder.rpartition("=")[2].partition("_")[0])

    def _store(
        self,
        head: Commit,
        rows: DataFrame,
        keep: Sequence[str],
        batch: BatchId | None,
        **notes: Any,
    ) -> Commit:
        if head.holds(batch):
            # Run a no-op write: streaming state advances only if the micro-batch is evaluated.
            rows.write.save(format="noop", mode="append")
            return head
        return self.log.commit(
            head, [*keep, *self._write(rows, head.next_label())], batch, **notes
        )

    def _write(self, rows: DataFrame, label: str) -> list[str]:
        root = self.log.root
        load_dir = f"{_LOAD_COLUMN}={label}"
        if not self._partition_by:
            rows.write.format(self._format).save(root / load_dir)
            return [load_dir]
        # Rebalance to split large partitions across tasks while writing each small partition as a single file.
        (
            rows.hint("rebalance", self._partition_by)
            .withColumn(_LOAD_COLUMN, lit(label))
            .sortWithinPartitions(self._partition_by, _LOAD_COLUMN, *self._sort_by)
            .write.partitionBy(self._partition_by, _LOAD_COLUMN)
            .save(root.path, self._format, mode="append")
        )
        return root.glob(f"{self._partition_by}=*/{load_dir}")

    def _read(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        root = self.log.root
        if not commit.number:
            if self._initial_schema is None:
                raise FileNotFoundError(f"nothing is stored at {root.path}")
            return create_literal_df(self.spark, [], self._initial_schema).limit(0)
        schema = StructType.fromJson(commit.notes["schema"]).toNullable()
        if not folders:
            return create_literal_df(self.spark, [], schema.toDDL()).limit(0)
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .option("basePath", root.path)
        )
        return reader.load([root / folder for folder in folders]).to(schema)


class BucketedTable(Table):
    """A table hash-partitioned by one key, so key lookups scan only the matching buckets."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, key: str, buckets: int
    ):
        """Open the table. An existing table keeps its original bucket count, regardless of `buckets`."""
        super().__init__(
            spark,
            root,
            schema=f"{schema}, {_BUCKET_COLUMN} int",
            partition_by=_BUCKET_COLUMN,
            sort_by=[key],
        )
        self._key, self._buckets = key, self.log.head().notes.get("buckets", buckets)
        self._bucket = pmod(F.hash(key), lit(self._buckets))

    def add(self, rows: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append rows and read them back. Replaying the last micro-batch returns the rows it originally wrote."""
        commit = self.append(
            rows.withColumn(_BUCKET_COLUMN, self._bucket), batch, buckets=self._buckets
        )
        return self.read_added(commit).drop(_BUCKET_COLUMN)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `keys_df`."""
        head = self.log.head()
        bucket_ids = keys_df.agg(collect_set(self._bucket.cast("string"))).first()[0]
        pruned_df = self._read(
            head,
            [
                folder
                for folder in head.folders
                if self.partition_of(folder) in bucket_ids
            ],
        )
        return pruned_df.join(keys_df, self._key, "left_semi").drop(_BUCKET_COLUMN)


class SideTable:
    """Metadata about a table's loads, stored as Parquet under `root/_NAME/` and committed atomically with them."""

    def __init__(self, table: Table, name: str, schema: str):
        self._log = table.log
        self._name = name
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the metadata rows for all committed loads."""
        root = self._log.root
        folders = self._log.head().notes.get(self._name)
        if not folders:
            return create_literal_df(root.spark, [], self._schema).limit(0)
        return root.spark.read.schema(self._schema).parquet(
            *(root / folder for folder in folders)
        )

    def stage(self, rows: DataFrame) -> dict[str, list[str]]:
        """Stage rows and return the `notes` to include in the table's next commit to make them visible."""
        head = self._log.head()
        folder = f"_{self._name}/{head.next_label()}"
        rows.write.parquet(self._log.root / folder)
        return {self._name: [*head.notes.get(self._name, ()), folder]}


class DraftBuild:
    """An uncommitted build of a `TableSet`, not yet visible to readers."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.entries: dict[str, dict[str, Any]] = {}
        self.tables: dict[str, DataFrame] = {}

    def store(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a table and make it immediately available in `tables`."""
        rows.write.parquet(self.folder / name, partitionBy=list(partition_by))
        self._add(name, schema=rows.schema.jsonValue())

    def store_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.folder.spark, lambda name: self.store(name, tables[name]), tables
        )

    def link(
        self, name: str, table: Table, commit: Commit, columns: Sequence[str]
    ) -> None:
        """Register a zero-copy reference to the given columns of another table, pinned to `commit`."""
        source_schema = StructType.fromJson(commit.notes["schema"])
        schema = StructType([source_schema[column] for column in columns])
        self._add(
            name,
            schema=schema.jsonValue(),
            root=table.log.root.path,
            commit=commit.number,
        )

    def _add(self, name: str, **entry: Any) -> None:
        self.entries[name] = entry
        self.tables[name] = _read_table(self.folder, name, entry)


class TableSet:
    """Named Parquet tables under `root/build=LABEL/NAME/` that are replaced in a single atomic commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    @contextmanager
    def replacing(self) -> Iterator[DraftBuild]:
        """Yield a draft build and commit it, replacing the current tables, if the block exits without an error."""
        head = self.log.head()
        folder = f"build={head.next_label()}"
        draft = DraftBuild(Folder(self.spark, self.log.root / folder))
        yield draft
        self.log.commit(head, [folder], tables=dict(sorted(draft.entries.items())))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables of the latest committed build, keyed by name."""
        head = self.log.head()
        if not head.number:
            raise FileNotFoundError(f"nothing is stored at {self.log.root.path}")
        folder = Folder(self.spark, self.log.root / head.folders[0])
        return {
            name: _read_table(folder, name, entry)
            for name, entry in head.notes["tables"].items()
        }

    def linked_commit(self, table: Table) -> int:
        """Return the commit number of `table` referenced by the latest build, or 0 if there is none."""
        entries = self.log.head().notes.get("tables", {}).values()
        return next(
            (
                entry["commit"]
                for entry in entries
                if entry.get("root") == table.log.root.path
            ),
            0,
        )


def _read_table(folder: Folder, name: str, entry: dict[str, Any]) -> DataFrame:
    schema = StructType.fromJson(entry["schema"]).toNullable()
    if "root" in entry:
        table = Table(folder.spark, entry["root"])
        return table.read(table.log.at(entry["commit"])).to(schema)
    return folder.spark.read.schema(schema).parquet(folder / name).to(schema)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, raising `TypeError` if a column's type has changed."""
    existing_types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if existing_types.get(field.name) not in (None, field.dataType.simpleString()):
            raise TypeError(
                f"{field.name} is stored as {existing_types[field.name]}, not {field.dataType.simpleString()}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing_types)]
    )

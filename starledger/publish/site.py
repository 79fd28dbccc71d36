"""Export the datasets as an audited build and promote it atomically."""

import hashlib
import json
import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property
from posixpath import basename
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    max_by,
    min_by,
    substr,
    substring_index,
)

from starledger import __version__
from starledger.functions import typed_literal, is_true
from starledger.models.lineup import Models
from starledger.operators.aggregates import union_by_name
from starledger.publish import audit, manifests
from starledger.publish.datasets import (
    DATASET_SORT_ORDER,
    Dataset,
    Datasets,
    ExportError,
    write_dataset,
)
from starledger.publish.manifests import (
    ENTRIES_TYPE,
    ENTRY_TYPE,
    MANIFEST_FILE,
    BUILD_META_FILE,
)
from starledger.session import run_concurrently
from starledger.sources.commits import CommitLog
from starledger.sources.csv_files import (
    PART_BYTES,
    format_part_name,
    list_part_names,
    read_ordered_csv,
    read_whole_files,
)
from starledger.sources.files import Folder
from starledger.sources.inputs import SCHEMAS, create_literal_df

log = logging.getLogger(__name__)

DATASET_VERSION = 1
POINTER_FILE = "current.json"


@dataclass(frozen=True)
class Limits:
    """Audit thresholds for an export. Volume caps apply only if set, and `growth=None` disables the growth check."""

    caps: audit.VolumeLimits = audit.NO_VOLUME_LIMITS
    growth: audit.GrowthLimits | None = audit.SITE_GROWTH_LIMITS
    fail_on_empty: bool = False


GROWTH_LIMITS_ONLY = Limits()
NO_LIMITS = Limits(growth=None)


class Build:
    """An immutable build folder with one folder of CSV part files per dataset, a build record and a manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @cached_property
    def record(self) -> dict[str, Any]:
        """The parsed build record."""
        return json.loads(self.folder.read_text(BUILD_META_FILE))

    @cached_property
    def entries(self) -> dict[str, dict[str, Any]]:
        """The manifest entries, keyed by path."""
        return {
            entry["path"]: entry
            for entry in json.loads(self.folder.read_text(MANIFEST_FILE))["files"]
        }

    def documents(self) -> DataFrame:
        """Return the build record and manifest as a single build log row, the input format of the audits."""
        file_names = {"build_meta": BUILD_META_FILE, "manifest": MANIFEST_FILE}
        contents = {
            key: self.folder.read_text(name)
            for key, name in file_names.items()
            if self.folder.exists(name)
        }
        return create_literal_df(self.spark, [contents], SCHEMAS["site_builds"])

    def files(self) -> DataFrame:
        """Return the `file_path` and `content` of every file in the build."""
        return read_whole_files(self.spark, self.folder.path).select(
            "file_path", "content"
        )

    def read(self, dataset: Dataset, numbered: bool = False) -> DataFrame:
        """Read a dataset with its declared schema, optionally with `record_no`.

        Raises ExportError if a record is missing or malformed.
        """
        df = read_ordered_csv(
            self.spark, [self._folder_of(dataset).path], dataset.schema, numbered
        )
        try:
            actual_count = df.agg(count("*"), *map(count, dataset.columns)).first()[0]
        except (Py4JJavaError, PySparkException) as error:
            raise ExportError(
                f"{dataset.name}: a header or a record is unreadable"
            ) from error
        if actual_count != (
            expected_count := self.entries[dataset.file_name]["row_count"]
        ):
            raise ExportError(
                f"{dataset.name}: {expected_count} records listed, {actual_count} found"
            )
        return df.fillna(
            "", [field.name for field in dataset.fields if field.is_required]
        )

    def texts(self, dataset: Dataset, ends_only: bool = False) -> DataFrame:
        """Read a dataset as raw strings, with `record_no`. `ends_only` reads only the first and last part files."""
        folder = self._folder_of(dataset)
        paths = [folder.path]
        if ends_only:
            part_names = list_part_names(folder)
            paths = [folder / name for name in {part_names[0], part_names[-1]}]
        schema = ", ".join(f"{name} string" for name in dataset.columns)
        return read_ordered_csv(self.spark, paths, schema, numbered=True).fillna("")

    def _folder_of(self, dataset: Dataset) -> Folder:
        if not self.folder.exists(f"{dataset.file_name}/{format_part_name(0)}"):
            raise ExportError(f"{self.folder.path} has no dataset {dataset.name}")
        return Folder(self.spark, self.folder / dataset.file_name)


def open_current_build(spark: SparkSession, root: str) -> Build | None:
    """The build that a site's `current.json` names, found as any outside reader finds it."""
    folder = Folder(spark, root)
    if not folder.exists(POINTER_FILE):
        return None
    return Build(
        spark, folder / json.loads(folder.read_text(POINTER_FILE))["datasets_dir"]
    )


@dataclass(frozen=True)
class Export:
    """The result of an export. `no_op` is true if the datasets match those of the build that was current."""

    build: Build
    is_promoted: bool
    no_op: bool

    def describe(self, datasets: Datasets) -> DataFrame:
        """Summarize each dataset with its header, the labels of its first and last records, and its manifest stats."""
        build = self.build

        def read_labels(dataset: Dataset) -> DataFrame:
            label_column = DATASET_SORT_ORDER[dataset.name][-1]
            label = (
                col(label_column)
                if label_column in dataset.columns
                else lit(None).cast("string")
            )
            return build.texts(dataset, ends_only=True).select(
                lit(dataset.name), label, "record_no"
            )

        entries = {
            name: build.entries[dataset.file_name] for name, dataset in datasets.items()
        }
        entry = typed_literal(entries, f"map<string, {ENTRY_TYPE}>")[col("dataset")]
        headers = (
            {"dataset": name, "header": ",".join(dataset.columns)}
            for name, dataset in datasets.items()
        )
        label_dfs = (
            read_labels(dataset).toDF("dataset", "label", "record_no")
            for dataset in datasets.values()
        )
        return (
            union_by_name(
                [
                    create_literal_df(
                        build.spark, headers, "dataset string, header string"
                    ),
                    *label_dfs,
                ]
            )
            .groupBy("dataset")
            .agg(
                F.max("header").alias("header"),
                entry.row_count.alias("row_count"),
                min_by("label", "record_no").alias("first_label"),
                max_by("label", "record_no").alias("last_label"),
                lit(build.record["snapshot_date"]).cast("date").alias("snapshot_date"),
                lit(self.no_op).alias("no_op"),
                entry.size_bytes.alias("size_bytes"),
                entry.sha256.alias("sha256"),
            )
        )


class Site:
    """An output root that stores builds under `builds/BUILD_ID/`.

    `datasets_dir` in `current.json` points to the current build. That file is replaced last during a promotion, so it
    always points to a complete build. The commit log records every promotion and prevents concurrent ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        datasets: Datasets,
        limits: Limits | None = None,
        part_bytes: int = PART_BYTES,
    ):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.datasets = datasets
        self.limits = limits or Limits()
        self._part_bytes = part_bytes

    def current(self) -> Build | None:
        """Return the build visible to readers, or None if no build has been promoted."""
        return open_current_build(self.spark, self.log.root.path)

    def build(self, build_id: str) -> Build:
        """Return a handle to the build with the given id, which may be current, staged or nonexistent."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", build_id):
            raise ExportError(f"{build_id!r} cannot be the name of a build folder")
        return Build(self.spark, self.log.root / _folder_of(build_id))

    def export(
        self,
        models: Models,
        *,
        run_date: date,
        tests_passed: bool,
        build_id: str | None = None,
        dry_run: bool = False,
        only: str | None = None,
    ) -> Export:
        """Write the datasets to a new build folder, audit it, and promote it unless this is a dry run.

        Any failure raises and leaves the current build unchanged. `only` restricts a dry run to one dataset.
        """
        if only is not None and not dry_run:
            raise ExportError("a single dataset can be exported only in a dry run")
        if only is not None and only not in self.datasets:
            raise ExportError(f"there is no dataset {only!r}")
        started_at = datetime.now(UTC)
        build_id = build_id or started_at.strftime("%Y%m%dT%H%M%S%fZ")
        build = self.build(build_id)
        if build.folder.exists():
            raise ExportError(f"the build {build_id} exists already")

        common_meta = {
            "dataset_version": DATASET_VERSION,
            "generated_at": started_at.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            "snapshot_date": _snapshot_date(models).isoformat(),
        }
        record = common_meta | {
            "build_id": build_id,
            "source_run_date": run_date.isoformat(),
            "dbt_test_passed": tests_passed,
            "datasets_dir": _folder_of(build_id),
            "exporter_version": __version__,
        }
        selected = (
            list(self.datasets.values()) if only is None else [self.datasets[only]]
        )
        entries = [
            *self._write_datasets(build, models, selected),
            _write_json_file(build, BUILD_META_FILE, record),
        ]
        _write_json_file(
            build,
            MANIFEST_FILE,
            common_meta | {"files": sorted(entries, key=lambda entry: entry["path"])},
        )
        return self._conclude(build, selected, promote=not dry_run)

    def promote(self, build_id: str) -> Export:
        """Promote a staged or earlier build if it is complete, matches its manifest and passes a new audit."""
        build = self.build(build_id)
        _validate_file_set(build, self.datasets.values())
        actual_entries = _fingerprint_build(build)
        for dataset in self.datasets.values():
            if actual_entries.get(dataset.file_name) != build.entries.get(
                dataset.file_name
            ):
                raise ExportError(f"{dataset.file_name} no longer matches the manifest")
        return self._conclude(build, self.datasets.values(), promote=True)

    def _conclude(
        self, build: Build, datasets: Iterable[Dataset], promote: bool
    ) -> Export:
        head = self.log.head()
        build_id = basename(build.folder.path)
        _validate_file_set(build, datasets)
        no_op = self._audit(build, self.current())
        if promote:
            self.log.commit(head, [_folder_of(build_id)])
            pointer = {"build_id": build_id, "datasets_dir": _folder_of(build_id)}
            self.log.root.replace_text(POINTER_FILE, json.dumps(pointer) + "\n")
        log.info("export: build %s, promoted %s, no-op %s", build_id, promote, no_op)
        return Export(build, is_promoted=promote, no_op=no_op)

    def _write_datasets(
        self, build: Build, models: Models, selected: list[Dataset]
    ) -> list[dict[str, Any]]:
        """Write the selected datasets and return manifest entries computed from the files on disk."""

        def write(dataset: Dataset) -> tuple[str, int]:
            path = build.folder / dataset.file_name
            return dataset.file_name, write_dataset(
                models[dataset.model], dataset, path, self._part_bytes
            )

        written_counts = dict(run_concurrently(self.spark, write, selected))
        entries = _fingerprint_build(build)
        if (
            actual_counts := {
                path: entry["row_count"] for path, entry in entries.items()
            }
        ) != written_counts:
            raise ExportError(
                f"the build holds the records {actual_counts} instead of {written_counts}"
            )
        return list(entries.values())

    def _audit(self, build: Build, current_build: Build | None) -> bool:
        """Raise if the build record or manifest fails the audit. Return whether the datasets are unchanged."""
        files, limits = col("files"), self.limits
        old = audit.filter_dataset_entries(
            typed_literal(
                current_build and list(current_build.entries.values()), ENTRIES_TYPE
            )
        )
        new = audit.filter_dataset_entries(files)
        # A manifest cannot contain its own checksum, but its size counts towards the volume limits.
        manifest_entry = _build_manifest_entry(
            MANIFEST_FILE, build.folder.read_text(MANIFEST_FILE)
        )
        all_entries = concat(files, typed_literal([manifest_entry], ENTRIES_TYPE))
        result = (
            manifests.with_manifest_entries(
                manifests.with_build_record(build.documents())
            )
            .select(
                audit.verdict(col("record"), files).alias("verdict"),
                audit.check_volume_limits(
                    all_entries, limits.caps, limits.fail_on_empty
                ).alias("volume"),
                (
                    audit.check_growth_limits(old, new, limits.growth)
                    if limits.growth
                    else array()
                ).alias("growth"),
                is_true(audit.count_changed_datasets(old, new) == 0).alias("no_op"),
            )
            .first()
        )
        if result.verdict != "ok":
            raise ExportError(f"the build cannot be promoted: {result.verdict}")
        for check in ("volume", "growth"):
            if result[check]:
                raise ExportError(
                    f"the build fails the {check} audit: {[row.asDict() for row in result[check]]}"
                )
        return result.no_op


def _folder_of(build_id: str) -> str:
    return f"builds/{build_id}"


def _snapshot_date(models: Models) -> date:
    kpi_row = models["site_kpis"].select("snapshot_date").first()
    if kpi_row is None or kpi_row.snapshot_date is None:
        raise ExportError("there are no snapshots to date the build by")
    return kpi_row.snapshot_date


def _write_json_file(
    build: Build, name: str, document: dict[str, Any]
) -> dict[str, Any]:
    text = json.dumps(document, indent=2, sort_keys=True) + "\n"
    build.folder.create_text(name, text)
    return _build_manifest_entry(name, text)


def _build_manifest_entry(name: str, text: str) -> dict[str, Any]:
    content = text.encode()
    digest = hashlib.sha256(content).hexdigest()
    return {
        "path": name,
        "sha256": digest,
        "size_bytes": len(content),
        "content_type": manifests.JSON_CONTENT_TYPE,
    }


def _fingerprint_build(build: Build) -> dict[str, dict[str, Any]]:
    """Compute one manifest entry per dataset from the files on disk."""
    relative_path = substr("file_path", lit(len(build.folder / "") + 1))
    parts_df = build.files().withColumn("path", substring_index(relative_path, "/", 1))
    parts_df = parts_df.filter(col("path").endswith(".csv"))
    return {
        entry.path: entry.asDict()
        for entry in manifests.fingerprint_datasets(parts_df).collect()
    }


def _validate_file_set(build: Build, datasets: Iterable[Dataset]) -> None:
    expected = {
        BUILD_META_FILE,
        MANIFEST_FILE,
        *(dataset.file_name for dataset in datasets),
    }
    if mismatched := expected.symmetric_difference(build.folder.glob("*")):
        raise ExportError(
            f"missing or unexpected in the build folder: {sorted(mismatched)}"
        )

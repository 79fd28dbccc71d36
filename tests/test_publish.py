"""Tests for value formatting, CSV reads and writes, audited exports and promotion replay."""

import hashlib
import json
import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from starledger.defaults import NOW, RUN_DATE
from starledger.plain_sql import load_sql
from starledger.plans.standard import STANDARD_DATASETS
from starledger.publish import manifests, promotion, queries
from starledger.publish.audit import VolumeLimits
from starledger.publish.dashboard import PANELS, Dashboard
from starledger.publish.datasets import (
    DATASET_SORT_ORDER,
    Dataset,
    ExportError,
    Field,
    write_dataset,
)
from starledger.publish.differences import compare_builds
from starledger.publish.promotion import replay_promotions
from starledger.publish.site import Limits, Site
from starledger.quality import public_safety
from tests import brute_force
from tests.builders import make_df, read_rows, make_site_build
from tests.support import (
    collect_dicts,
    read_data_files,
    collect_sorted_rows,
    sql_connection,
)

# Two datasets with minimal schemas keep the exporter tests short.
MINIMAL_DATASETS = {
    "site_kpis": Dataset("site_kpis", (Field("snapshot_date", "date"),)),
    "repo_trend_monthly": Dataset(
        "repo_trend_monthly",
        (Field("snapshot_month", "date"), Field("repo_full_name", "string")),
    ),
}
TREND_DATASET = MINIMAL_DATASETS["repo_trend_monthly"]


def make_minimal_models(spark, rows):
    date_col = lit(date(2026, 4, 1))
    return {
        "site_kpis": spark.range(1).select(date_col.alias("snapshot_date")),
        "repo_trend_monthly": spark.range(rows)
        .select(date_col, col("id").cast("string"))
        .toDF(*TREND_DATASET.columns),
    }


def export(site, rows, **options):
    return site.export(
        make_minimal_models(site.spark, rows),
        **{"run_date": RUN_DATE, "tests_passed": True} | options,
    )


def local(build):
    return Path(build.folder.path.removeprefix("file:"))


def get_rows_in_export_order(data_dir, dataset):
    order_by = ", ".join(
        f"{name[1:]} DESC" if name[0] == "-" else name
        for name in DATASET_SORT_ORDER[dataset.name]
    )
    relation = (
        sql_connection(data_dir)
        .sql(load_sql(dataset.model))
        .order(order_by)
        .select(*dataset.columns)
    )
    return relation.to_arrow_table().to_pylist()


def test_json_rows_are_validated_and_formatted_as_csv(spark, data_dir, tables):
    rows = read_rows(data_dir, "export_rows")
    valid_row = get_rows_in_export_order(data_dir, STANDARD_DATASETS["repo_top"])[0]
    # Synthetic variations of one valid row, many of them deliberately invalid.
    variations = {
        "stargazers_count": [
            "+007",
            "-0",
            "-012",
            2**63 - 1,
            5.0,
            1e20,
            1.5,
            "1.0",
            " 1",
            "1\n",
            [1],
            True,
        ],
        "repo_popularity_score": [1e-7, 1e22, 12345678.0, -0.5, 2**53 + 1, "1.5"],
        "is_fork": [1.0, 2, "1", "true", None],
        "description": ['a, "b"\r\n', " \\ ", None, 5, {}],
        "generated_at": [
            "2026-03-04 05:06:07.000",
            "2026-03-04T05:06:07.25-08:00",
            "2026-03-04",
            20260304,
        ],
    }
    payloads = [
        json.dumps(valid_row | {key: value}, default=str)
        for key, values in variations.items()
        for value in values
    ]
    payloads += ["{}", "[]", "", payloads[0] + "}"]
    rows += [
        {"row_id": row_id, "dataset": "repo_top", "row_json": payload}
        for row_id, payload in enumerate(payloads)
    ]

    expected_violations, expected_lines = [], []
    for row in rows:
        key, dataset = (row["row_id"], row["dataset"]), STANDARD_DATASETS[
            row["dataset"]
        ]
        parsed = brute_force.parse_json_object(row["row_json"]) or {}
        if list(parsed) != dataset.columns:
            expected_violations.append((*key, "", "shape"))
            continue
        typed_values = {
            field: brute_force.parse_json_value(parsed[field.name], field)
            for field in dataset.fields
        }
        row_violations = [
            (*key, field.name, "type")
            for field, value in typed_values.items()
            if value is brute_force.INVALID
        ]
        row_violations += [
            (*key, field.name, "required")
            for field, value in typed_values.items()
            if value is None and field.is_required
        ]
        expected_violations += row_violations
        if not row_violations:
            expected_lines.append(
                (*key, brute_force.csv_line(list(typed_values.values())))
            )
    input_dir = tables(export_rows=rows)
    assert collect_sorted_rows(queries.check_contract(spark, input_dir)) == sorted(
        expected_violations
    )
    assert collect_sorted_rows(queries.export_format(spark, input_dir)) == sorted(
        expected_lines
    )


def test_csv_export_is_byte_exact_and_overwrites_on_rerun(
    spark, data_dir, small_dir, tmp_path
):
    dataset = STANDARD_DATASETS["repo_top"]
    expected_lines = [
        ",".join(dataset.columns),
        *(
            brute_force.csv_line(list(row.values()))
            for row in get_rows_in_export_order(data_dir, dataset)
        ),
    ]
    queries.csv_export(spark, small_dir, target=str(tmp_path))
    assert collect_sorted_rows(
        queries.csv_export(spark, data_dir, target=str(tmp_path))
    ) == list(enumerate(expected_lines))
    assert (
        list(read_data_files(tmp_path).values())[-1]
        == "".join(f"{line}\r\n" for line in expected_lines).encode()
    )


@pytest.mark.parametrize("name", STANDARD_DATASETS)
def test_typed_csv_scan_applies_dataset_schema(spark, data_dir, name):
    dataset, expected = STANDARD_DATASETS[name], []
    for file in read_rows(data_dir, "export_files"):
        records = (
            brute_force.parse_typed_records(file["content"], dataset)
            if file["file_name"] == dataset.file_name
            else []
        )
        for record_no, record in enumerate(records, start=1):
            is_readable = (
                list(record or ()) == dataset.columns
                and brute_force.INVALID not in record.values()
            )
            typed_values = (
                record.values() if is_readable else [None] * len(dataset.columns)
            )
            expected.append((file["folder_id"], record_no, is_readable, *typed_values))
    assert collect_sorted_rows(queries.typed_csv_scan(spark, data_dir, name)) == sorted(
        expected
    )


def test_export_summary_matches_promoted_files(spark, data_dir, tmp_path):
    summaries = {
        row.pop("dataset"): row
        for row in collect_dicts(
            queries.export_site_data(spark, data_dir, target=str(tmp_path))
        )
    }
    snapshot_date = get_rows_in_export_order(data_dir, STANDARD_DATASETS["site_kpis"])[
        0
    ]["snapshot_date"]
    assert summaries.keys() == STANDARD_DATASETS.keys()
    for name, dataset in STANDARD_DATASETS.items():
        rows, label_column = get_rows_in_export_order(data_dir, dataset), (
            None if name == "site_kpis" else DATASET_SORT_ORDER[name][-1]
        )
        records = [dataset.columns, *(list(row.values()) for row in rows)]
        content = "".join(
            f"{brute_force.csv_line(record)}\r\n" for record in records
        ).encode()
        assert summaries[name] == {
            "header": ",".join(dataset.columns),
            "row_count": len(rows),
            "first_label": rows[0].get(label_column),
            "last_label": rows[-1].get(label_column),
            "snapshot_date": snapshot_date,
            "no_op": False,
            "size_bytes": len(content),
            "sha256": hashlib.sha256(
                hashlib.sha256(content).hexdigest().encode()
            ).hexdigest(),
        }

    current_build = Site(spark, str(tmp_path), STANDARD_DATASETS).current()
    assert public_safety.find_private_fields_in_builds(
        current_build.documents()
    ).isEmpty()
    panels = Dashboard(spark, f"{tmp_path}/panels").build(
        current_build, STANDARD_DATASETS, NOW
    )
    assert panels.keys() == PANELS.keys() | {"site_freshness"}
    assert collect_sorted_rows(
        panels["site_freshness"], "snapshot_date", "source_run_date"
    ) == [(snapshot_date, RUN_DATE)]


def test_write_dataset_rejects_schema_violations_before_writing(spark, tmp_path):
    df = make_minimal_models(spark, 3)["repo_trend_monthly"]
    error_cases = {
        "has the columns": df.select(*reversed(df.columns)),
        "which is no date": df.withColumn("snapshot_month", lit(1)),
        "nulls in required columns: {'repo_full_name': 1}": df.replace(
            "1", None, "repo_full_name"
        ),
    }
    for message, invalid_df in error_cases.items():
        with pytest.raises(ExportError, match=message):
            write_dataset(invalid_df, TREND_DATASET, f"{tmp_path}/out")
    assert not read_data_files(tmp_path)


def test_failed_export_keeps_previous_build_current(spark, tmp_path, stopped_at):
    def make_site(**limits):
        return Site(spark, f"{tmp_path}/site", MINIMAL_DATASETS, Limits(**limits))

    export(make_site(), 1_000, build_id="first")
    error_cases = {
        "growth audit": lambda: export(make_site(), 2_001),
        "'problem': 'rows'": lambda: export(
            make_site(caps=VolumeLimits(rows={TREND_DATASET.file_name: 9})), 10
        ),
        "'problem': 'total'": lambda: export(
            make_site(caps=VolumeLimits(total_size=100)), 10
        ),
        "'path': 'manifest.json'": lambda: export(
            make_site(caps=VolumeLimits(sizes={"manifest.json": 100})), 10
        ),
        "'problem': 'empty'": lambda: export(make_site(fail_on_empty=True), 0),
        "tests_not_passed": lambda: export(make_site(), 10, tests_passed=False),
        "exists already": lambda: export(make_site(), 10, build_id="first"),
        "name of a build folder": lambda: export(
            make_site(), 10, build_id="../outside"
        ),
        "only in a dry run": lambda: export(make_site(), 10, only="site_kpis"),
    }
    for message, run_export in error_cases.items():
        with pytest.raises(ExportError, match=message):
            run_export()
    with stopped_at("site"):
        export(make_site(), 10)
    assert make_site().current().record["build_id"] == "first"
    export(make_site(), 2_000, build_id="doubled")
    assert make_site().current().record["build_id"] == "doubled"


def test_unchanged_multipart_export_is_no_op(spark, tmp_path):
    site = Site(spark, str(tmp_path), MINIMAL_DATASETS, part_bytes=500)
    first_export = export(site, 100)
    (local(first_export.build) / "stray.txt").write_text("left behind")
    second_export = export(site, 100, run_date=date(2026, 6, 1))
    assert (first_export.no_op, second_export.no_op, export(site, 99).no_op) == (
        False,
        True,
        False,
    )
    assert not (local(second_export.build) / "stray.txt").exists()

    parts = list(
        read_data_files(local(second_export.build) / TREND_DATASET.file_name).values()
    )
    digests = "".join(hashlib.sha256(part).hexdigest() for part in parts)
    assert len(parts) > 1
    assert second_export.build.entries[TREND_DATASET.file_name] == {
        "path": TREND_DATASET.file_name,
        "sha256": hashlib.sha256(digests.encode()).hexdigest(),
        "size_bytes": sum(map(len, parts)),
        "content_type": "text/csv",
        "row_count": 100,
    }
    numbered_names = collect_sorted_rows(
        second_export.build.read(TREND_DATASET, numbered=True),
        "record_no",
        "repo_full_name",
    )
    assert numbered_names == list(enumerate(sorted(map(str, range(100))), start=1))


def test_dry_run_stages_single_dataset_without_publishing(spark, tmp_path):
    site = Site(spark, str(tmp_path), MINIMAL_DATASETS)
    staged_build = export(site, 0, dry_run=True, only=TREND_DATASET.name).build
    assert staged_build.folder.glob("*") == [
        "build_meta.json",
        "manifest.json",
        TREND_DATASET.file_name,
    ]
    assert staged_build.record["snapshot_date"] == "2026-04-01"
    assert site.current() is None


def test_promote_requires_complete_unmodified_staged_build(spark, tmp_path):
    site = Site(spark, str(tmp_path), MINIMAL_DATASETS)
    export(site, 2, build_id="whole", dry_run=True)
    export(site, 2, build_id="partial", dry_run=True, only=TREND_DATASET.name)
    modified_build = export(site, 2, build_id="changed", dry_run=True).build
    (local(modified_build) / TREND_DATASET.file_name / "added.csv").write_text(
        "snapshot_month,repo_full_name\r\n"
    )
    for build_id, message in {
        "absent": "missing",
        "partial": "site_kpis.csv",
        "changed": "no longer matches",
    }.items():
        with pytest.raises(ExportError, match=message):
            site.promote(build_id)
    assert site.current() is None
    site.promote("whole")
    assert site.current().read(TREND_DATASET).count() == 2


def test_build_read_raises_on_missing_or_corrupt_dataset(spark, tmp_path):
    build = export(
        Site(spark, str(tmp_path), MINIMAL_DATASETS),
        1,
        dry_run=True,
        only=TREND_DATASET.name,
    ).build
    with pytest.raises(ExportError, match="has no dataset"):
        build.read(MINIMAL_DATASETS["site_kpis"])
    header = "snapshot_month,repo_full_name"
    error_cases = {
        f"{header}\r\nApril,a\r\n": "unreadable",
        f"{header}\r\n2026-04-01\r\n": "unreadable",
        "month,name\r\n2026-04-01,a\r\n": "unreadable",
        f"{header}\r\n2026-04-01,a\r\n": "1 records listed, 2 found",
    }
    for content, message in error_cases.items():
        (local(build) / TREND_DATASET.file_name / "part-0000001.csv").write_text(
            content
        )
        with pytest.raises(ExportError, match=message):
            build.read(TREND_DATASET)


def test_writes_one_manifest_per_folder_sorted_by_path(spark, tmp_path, many_slices):
    file_names = {1: list("cab"), 2: [str(i) for i in range(10_001)], 3: ["z"]}
    files = [
        {"folder_id": folder_id, "file_name": name, "content": ""}
        for folder_id in file_names
        for name in file_names[folder_id]
    ]
    manifests.write_folder_manifests(
        make_df(spark, "export_files", files), str(tmp_path)
    )
    remaining_json = b"".join(read_data_files(tmp_path).values()).decode()
    actual = []
    while remaining_json:
        manifest, end = json.JSONDecoder().raw_decode(remaining_json)
        actual.append(
            (manifest["folder_id"], [entry["path"] for entry in manifest["files"]])
        )
        remaining_json = remaining_json[end:].lstrip()
    assert actual == [
        (folder_id, sorted(file_names[folder_id])) for folder_id in file_names
    ]


def test_external_reader_resolves_uncapped_build_via_pointer_file(spark, tmp_path):
    site = Site(spark, str(tmp_path), MINIMAL_DATASETS)
    export(site, 100_001)
    export(site, 1, dry_run=True)
    current_dir = (
        tmp_path / json.loads((tmp_path / "current.json").read_text())["datasets_dir"]
    )
    assert (
        b"".join(read_data_files(current_dir / TREND_DATASET.file_name).values()).count(
            b"\r\n"
        )
        == 1 + 100_001
    )


def test_compare_builds_reports_row_level_differences(spark, tmp_path):
    count_fields = (
        Field("stargazers_count", "integer"),
        Field("forks_count", "integer", is_required=False),
    )
    datasets = {
        TREND_DATASET.name: Dataset(
            TREND_DATASET.name, (*TREND_DATASET.fields, *count_fields)
        )
    }

    def publish(*rows):
        trend_df = spark.createDataFrame(
            [(date(2026, 4, 1), *row) for row in rows],
            datasets[TREND_DATASET.name].schema,
        )
        models = make_minimal_models(spark, 0) | {TREND_DATASET.name: trend_df}
        return (
            Site(spark, str(tmp_path), datasets)
            .export(models, run_date=RUN_DATE, tests_passed=True)
            .build
        )

    old_build = publish(("", 1, None), ("gone", 2, 0), ("same", 3, 0))
    new_build = publish(("", 4, 0), ("new", 5, 0), ("same", 3, 0))
    assert collect_sorted_rows(
        compare_builds(old_build, new_build, datasets).drop("dataset")
    ) == [
        ("2026-04-01 ", "changed", "stargazers_count,forks_count", 1, 4),
        ("2026-04-01 gone", "removed", None, 2, None),
        ("2026-04-01 new", "added", None, None, 5),
    ]


def test_check_volume_limits_are_inclusive(spark, tables):
    input_dir = tables(
        site_builds=[
            make_site_build(excess, 100_000 + excess, size=15 * 2**20 + excess)
            for excess in (0, 1)
        ]
    )
    assert collect_sorted_rows(
        queries.check_volume(spark, input_dir), "build_no", "problem"
    ) == [(1, "bytes"), (1, "rows")]


def test_growth_guard_requires_exceeding_both_absolute_and_ratio_thresholds(
    spark, tables
):
    builds = [
        make_site_build(1, 1, "/within", size=1),
        make_site_build(2, 1 + 1_000, "/within", size=1 + 262_144),
    ]
    builds += [
        make_site_build(3, 1, "/beyond", size=1),
        make_site_build(4, 2 + 1_000, "/beyond", size=2 + 262_144),
    ]
    flagged_df = queries.growth_guard(spark, tables(site_builds=builds))
    assert collect_sorted_rows(flagged_df, "output_root", "measure") == [
        ("/beyond", "bytes"),
        ("/beyond", "rows"),
    ]


def test_promotion_replay_matches_brute_force_on_sample_builds(spark, data_dir):
    connection = sql_connection(data_dir)
    oversized_builds = (
        connection.sql(load_sql("check_volume")).select("build_no, 'volume'").fetchall()
    )
    invalid_builds = (
        connection.sql(load_sql("check_build"))
        .filter("verdict <> 'ok'")
        .select("build_no, 'invalid'")
        .fetchall()
    )
    expected = brute_force.simulate_promotions(
        read_rows(data_dir, "site_builds"), dict(oversized_builds + invalid_builds)
    )
    assert collect_sorted_rows(queries.promotion_replay(spark, data_dir)) == expected


@pytest.mark.parametrize("stretch_length", [3, 20])
def test_promotion_replay_is_exact_across_chunk_boundaries(
    spark, many_slices, stretch_length
):
    rng = random.Random(6)
    row_counts = {
        "/jumpy": rng.choices([900, 1_800, 3_500, 6_000, 11_000, None], k=150),
        "/stuck": [5_000] * 10
        + [1]
        + [5_000] * 200
        + [900, 1_800, 5_000, 3_600, 5_000],
        "/single": [7],
    }
    build_specs = enumerate(
        (site, count) for site, counts in row_counts.items() for count in counts
    )
    invalid_builds = {
        build_no: "invalid" for build_no in [*range(8), *rng.sample(range(360), 40)]
    }
    builds = [
        make_site_build(build_no, count, site, passed=build_no not in invalid_builds)
        for build_no, (site, count) in build_specs
    ]
    replayed_df = replay_promotions(
        make_df(spark, "site_builds", builds), stretch_length=stretch_length
    )
    assert collect_sorted_rows(replayed_df) == brute_force.simulate_promotions(
        builds, invalid_builds
    )


def test_promotion_replay_converges_quickly_on_long_run_of_rejected_builds(
    spark, monkeypatch
):
    iteration_spy = Mock(wraps=promotion._with_better_start)
    monkeypatch.setattr(promotion, "_with_better_start", iteration_spy)
    builds = [
        make_site_build(build_no, 5_000 if build_no else 1) for build_no in range(100)
    ]
    replayed_df = replay_promotions(
        make_df(spark, "site_builds", builds), stretch_length=5
    )
    assert set(collect_sorted_rows(replayed_df, "current_build_no")) == {(0,)}
    assert iteration_spy.call_count <= 3

"""Tests for the monthly refresh pipeline, the pre-publish quality gate and the CLI."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from starledger.cli import main
from starledger.defaults import HOST
from starledger.models.history import SnapshotHistory
from starledger.models.queries import current_state
from starledger.plans import queries
from starledger.plans.refresh import Inputs, Portfolio
from starledger.plans.standard import STANDARD_RULES
from starledger.sources.inputs import SNAPSHOT_SCHEMA, read_input
from starledger.streaming.jobs import TrackCurrentState
from tests import brute_force
from tests.builders import (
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
    assert_same_rows,
    read_data_files,
    get_executed_plan,
    collect_sorted_rows,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def month_dir(tables):
    """May inputs for four repositories: already landed, due for a fetch, not yet discovered, and returning 404."""
    backdated_file = make_snapshot_file("a/due", "2026-05-02T08:00:00Z", 7)
    backdated_file["file_path"] = backdated_file["file_path"].replace(
        "2026-05", "2026-04"
    )
    return tables(
        catalog_urls=catalog(url("a/landed"), url("a/due"), url("a/gone"), "junk"),
        search_pages=[page(1, 1, "b/found", "a/due")],
        snapshot_files=[
            make_snapshot_file("a/landed", "2026-05-01T00:00:00Z", 1),
            make_snapshot_file("a/due", stars=5),
            backdated_file,
        ],
        fetch_responses=[
            response("a/landed", stars=9),
            response("a/due", "2026-05-02T08:00:00.7", 20, response_id=0),
            response("b/found", "2026-05-03T08:00", 300),
            response("a/gone", status_code=404),
        ],
    )


EXPECTED_PUBLISHED_ROWS = [
    (dataset, row_count, stars, 0, date(2026, 5, 3), 0, True)
    for dataset, row_count, stars in [
        ("language_summary", 1, 321),
        ("owner_summary", 2, 321),
        ("repo_top", 3, 321),
        ("repo_trend_monthly", 4, 326),
        ("site_kpis", 1, 321),
        ("topic_summary", 1, 321),
    ]
]


def load_sample_documents(data_dir):
    """Return the valid JSON documents from the sample snapshot files, in arrival order."""
    valid_file_ids = {
        row["file_id"] for row in run_reference_sql(data_dir, "staged_files")
    }
    files = sorted(
        read_rows(data_dir, "snapshot_files"), key=lambda file: file["file_id"]
    )
    return [
        json.loads(file["content"])
        for file in files
        if file["file_id"] in valid_file_ids
    ]


def to_flat_snapshots(documents):
    columns = [field.split() for field in SNAPSHOT_SCHEMA.split(",")]
    return [
        snapshot("any/name")
        | {
            name: brute_force.extract_flat_value(document, name, dtype)
            for name, dtype in columns
        }
        for document in documents
    ]


def count_failing_rules(data_dir):
    models = {
        name: run_reference_sql(data_dir, name)
        for name in {rule.model for rule in STANDARD_RULES}
    }
    return sum(
        brute_force.count_rule_failures(models[rule.model], rule) > 0
        for rule in STANDARD_RULES
    )


def test_refresh_publishes_and_rerun_is_idempotent_without_reparsing(
    spark, month_dir, tmp_path
):
    root = f"{tmp_path}/team=data/100% open/"
    assert (
        collect_sorted_rows(queries.monthly_refresh(spark, month_dir, target=root))
        == EXPECTED_PUBLISHED_ROWS
    )
    trend_files = read_data_files(Path(root, "warehouse", "trend"))
    with patch.object(
        SnapshotHistory, "add", autospec=True, side_effect=SnapshotHistory.add
    ) as add_spy:
        assert (
            collect_sorted_rows(queries.monthly_refresh(spark, month_dir, target=root))
            == EXPECTED_PUBLISHED_ROWS
        )
    assert "from_json" not in get_executed_plan(add_spy.call_args.args[1])
    assert (
        trend_files and read_data_files(Path(root, "warehouse", "trend")) == trend_files
    )
    assert Portfolio(spark, root).history.read().count() == 4


def test_refresh_applies_catalog_edits_and_retains_old_snapshots(spark, tmp_path):
    portfolio = Portfolio(spark, str(tmp_path))
    june = date(2026, 6, 5)
    responses = [
        response("a/removed", "2026-05-20T08:00", 1),
        response("b/found", "2026-05-20T08:00", 2),
    ]
    responses += [
        response(name, "2026-04-01T08:00", 30, run_date=june)
        for name in ("a/removed", "b/found", "c/hand")
    ]
    late_file = make_snapshot_file("d/late", "2026-01-01T00:00:00Z", 400)
    early_file = make_snapshot_file("d/early")

    def run_refresh(run_date, catalog_repo, files, pages):
        tables = {
            "fetch_responses": responses,
            "catalog_urls": catalog(url(catalog_repo)),
        }
        tables |= {"search_pages": pages, "snapshot_files": files}
        inputs = Inputs(
            **{name: make_df(spark, name, rows) for name, rows in tables.items()}
        )
        return portfolio.refresh(
            inputs, host=HOST, run_date=run_date, as_of=june, skip_export=True
        )

    run_refresh(date(2026, 5, 5), "a/removed", [early_file], [page(1, 1, "b/found")])
    second_run = run_refresh(june, "c/hand", [early_file, late_file], [])
    assert collect_sorted_rows(second_run.fetch.outcomes, "repo", "outcome") == [
        ("found", "saved"),
        ("hand", "saved"),
    ]
    assert collect_sorted_rows(portfolio.catalog.lines()) == [
        (1, url("c/hand")),
        (2, url("b/found")),
    ]
    expected = [
        ("early", 0),
        ("found", 2),
        ("found", 30),
        ("hand", 30),
        ("late", 400),
        ("removed", 1),
    ]
    assert (
        collect_sorted_rows(portfolio.history.read(), "meta_repo", "stargazers_count")
        == expected
    )
    assert (
        collect_sorted_rows(
            second_run.release.models["repo_trend_monthly"],
            "repo_name",
            "stargazers_count",
        )
        == expected
    )


def test_refresh_recovers_from_failure_at_each_stage(
    spark, month_dir, tmp_path, stopped_at
):
    portfolio = Portfolio(spark, str(tmp_path))
    for stage in ("catalog", "landing", "history", "warehouse", "site"):
        with stopped_at(stage):
            queries.monthly_refresh(spark, month_dir, target=str(tmp_path))
        assert portfolio.site.current() is None
    assert (
        collect_sorted_rows(
            queries.monthly_refresh(spark, month_dir, target=str(tmp_path))
        )
        == EXPECTED_PUBLISHED_ROWS
    )
    assert (
        portfolio.catalog.size(),
        portfolio.landing.documents().count(),
        portfolio.history.read().count(),
    ) == (5, 2, 4)


def test_incremental_refresh_parses_only_new_landing_partition(
    spark, tmp_path, monkeypatch
):
    portfolio = Portfolio(spark, str(tmp_path))
    add_spy = Mock(wraps=portfolio.history.add)
    monkeypatch.setattr(portfolio.history, "add", add_spy)
    responses = [response("a/kept", stars=1), response("a/vanished", stars=20)]
    responses.append(
        response("a/kept", "2026-06-02T08:00", 300, run_date=date(2026, 6, 2))
    )
    catalog_rows = catalog(url("a/kept"), url("a/vanished"))
    inputs = Inputs(
        make_df(spark, "fetch_responses", responses),
        make_df(spark, "catalog_urls", catalog_rows),
    )
    for run_date in (date(2026, 5, 5), date(2026, 6, 5)):
        models = portfolio.refresh(
            inputs, host=HOST, run_date=run_date, as_of=run_date, skip_export=True
        ).release.models
    assert {path.split("/")[-3] for path in add_spy.call_args.args[0].inputFiles()} == {
        "extract_date=2026-06-01"
    }
    assert collect_sorted_rows(models["site_kpis"], "repo_count", "total_stars") == [
        (2, 320)
    ]
    assert collect_sorted_rows(models["repo_trend_monthly"], "stargazers_count") == [
        (1,),
        (20,),
        (300,),
    ]


def test_discovery_and_export_can_be_skipped(spark, month_dir, tmp_path):
    result_df = queries.monthly_refresh(
        spark, month_dir, skip_discovery=True, skip_export=True, target=str(tmp_path)
    )
    assert collect_sorted_rows(
        result_df.filter("dataset = 'repo_top'"),
        "total_stars",
        "failed_rules",
        "published",
    ) == [(21, 0, False)]
    assert Portfolio(spark, str(tmp_path)).site.current() is None


def test_failing_rule_blocks_export(spark, tables, tmp_path):
    input_dir = tables(
        snapshot_files=[
            make_snapshot_file("a/a", stars=4, pushed_at="2030-01-01T00:00:00Z")
        ]
    )
    result_df = queries.monthly_refresh(spark, input_dir, target=str(tmp_path))
    assert set(
        collect_sorted_rows(result_df, "total_stars", "failed_rules", "published")
    ) == {(4, 1, False)}
    assert not (tmp_path / "site").exists()


@pytest.mark.parametrize(
    ("file_fault", "flat_fault", "expected"),
    [
        (
            {},
            {"pushed_at": at("2030-01-01")},
            [(1, 0, True, 1, 1, 4), (2, 1, False, 1, 1, 4)],
        ),
        (
            {"visibility": None},
            {},
            [(1, 3, False, None, None, None), (2, 0, True, 2, 2, 11)],
        ),
    ],
)
def test_gated_publish_exposes_only_passing_builds(
    spark, tables, file_fault, flat_fault, expected
):
    input_dir = tables(
        snapshot_files=[make_snapshot_file("a/a", stars=4, **file_fault)],
        repo_snapshots=[
            snapshot("a/a", stars=5),
            snapshot("a/b", stars=6, **flat_fault),
        ],
    )
    assert collect_sorted_rows(queries.gated_publish(spark, input_dir)) == expected


def test_cli_runs_stages_individually(spark, month_dir, tmp_path, capsys):
    def run_cli(command, expected_code=0):
        assert (
            main([*command.split(), "--root", str(tmp_path / "root")], spark)
            == expected_code
        )
        return json.loads(capsys.readouterr().out)

    (tmp_path / "urls.csv").write_text(f"url\n{url('a/due')}\njunk\n")
    assert "nothing is stored" in run_cli("test", expected_code=1)["error"]
    assert (
        run_cli(
            f"discover --catalog {tmp_path}/urls.csv --search-pages {month_dir}/search_pages.parquet"
        )["added"]
        == 1
    )
    fetch_summary = run_cli(
        f"fetch --host forge.example --responses {month_dir}/fetch_responses.parquet --run-date 2026-05-09"
    )
    assert fetch_summary.pop("reasons") == {"invalid": 1}
    assert fetch_summary == {
        "total": 2,
        "saved": 2,
        "skipped": 0,
        "failed": 0,
        "rejected_lines": 1,
    }
    assert len(run_cli("build --as-of 2026-05-05")["models"]) == 14
    assert (
        "repo_top: not_future(snapshot_date)"
        in run_cli("export --as-of 2026-05-02", expected_code=1)["failures"]
    )
    assert not run_cli("export --as-of 2026-05-05 --build-id draft --dry-run")[
        "promoted"
    ]
    assert run_cli("scan draft") == {"failures": {}}
    assert run_cli("promote draft")["promoted"]
    assert run_cli("export --as-of 2026-05-05 --build-id may")["promoted"]
    assert "top_languages" in run_cli("dashboard")["panels"]


def test_cli_runs_query(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "models.site_kpis",
                "--data",
                small_dir,
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1


def test_cli_runs_streaming_job(spark, small_dir, tmp_path):
    snapshots_df = read_input(spark, small_dir, "repo_snapshots")
    snapshots_df.write.parquet(f"{tmp_path}/inbox")
    assert (
        main(
            [
                "stream",
                "current-state",
                "--root",
                str(tmp_path),
                "--inbox",
                f"{tmp_path}/inbox",
            ],
            spark,
        )
        == 0
    )
    state_df = TrackCurrentState(spark, f"{tmp_path}/streams/current-state").result()
    assert_same_rows(
        state_df.drop("snapshot_id", "landed_at"), current_state(spark, small_dir)
    )

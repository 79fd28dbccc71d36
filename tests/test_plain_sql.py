"""Test that queries with a plain SQL equivalent return the same results as that reference SQL."""

import pytest

from starledger.plain_sql import load_sql
from tests.builders import (
    at,
    catalog,
    page,
    response,
    make_site_build,
    snapshot,
    make_snapshot_file,
    url,
)
from tests.random_tables import generate_random_tables
from tests.support import QUERIES_WITH_SQL, assert_matches_sql, sql_connection

parametrize_all_queries = pytest.mark.parametrize("name", QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def odd_dir(tables) -> str:
    """Write synthetic edge cases: ties, duplicates, blank and inconsistent names, gaps, and non-ASCII text."""
    daily_snapshots = [
        snapshot(
            "a/polled",
            f"2026-01-{day:02}T00:00:00.25",
            day,
            language="AB"[day % 2],
            id=7,
        )
        for day in range(1, 29)
    ]
    snapshots = [
        *daily_snapshots,
        *daily_snapshots[:9],
        snapshot("a/polled", "2026-01-28T00:00:00.25", 99, topics=["x", "x", ""], id=8),
        snapshot(
            "A/Polled", "2026-02-28T23:59:59.999999", 5, topics=["x", "no_topic"], id=8
        ),
        snapshot(
            "A/Polled",
            "2026-03-01T00:00",
            9,
            topics=["y", "x"],
            pushed_at=at("2031-01-01"),
            id=9,
        ),
        snapshot(
            "",
            "2025-10-31T23:00",
            language="Unknown",
            description='one, "two"\r\nthree\\',
        ),
        snapshot(
            "b/\N{GRINNING FACE}",
            "2026-04-01",
            pushed_at=at("2026-04-05"),
            organization_login=" org ",
        ),
        snapshot(
            "b/\N{FULLWIDTH TILDE}",
            "2026-04-01",
            pushed_at=at("1969-12-31T23:59:59.5"),
            archived=True,
        ),
        snapshot(
            "c/other-name",
            "2026-04-02",
            2**40,
            meta_owner="b",
            meta_repo="\N{FULLWIDTH TILDE}",
        ),
        snapshot(
            "d/late",
            "2026-01-05",
            3,
            landed_at=at("2026-04-03"),
            visibility="Public",
            pushed_at=at("2026-01-01"),
        ),
        snapshot("e/untimed", None),
        snapshot("f/user", meta_entity="Repository"),
    ]
    files = [
        make_snapshot_file("c/other-name", "2026-04-02T00:00:00Z", 1),
        make_snapshot_file("g/new", "2026-05-01T01:00:00+02:00", 2, topics=["t"]),
        make_snapshot_file("g/new", "2026-04-30T23:00:00", "many", forks_count=-1),
        make_snapshot_file("h/old", "2020-01-01T00:00:00.5Z"),
        make_snapshot_file("i/cut") | {"content": '{"_meta": {"entity": "repository"'},
        make_snapshot_file("j/stray")
        | {"file_path": "extract_date=2026-05-01/owner=j/repo=stray/old/1.json"},
    ]
    duplicate_response = response("j/stray", "2026-05-02T08:59:59.9")
    return tables(
        repo_snapshots=snapshots,
        snapshot_files=files,
        catalog_urls=catalog(
            None,
            " ",
            url("g/new"),
            url("j/stray/"),
            f"\t{url('j/stray')}\r\n",
            "//forge.example/k/ l",
            url("d/late#top"),
        ),
        search_pages=[
            page(1, 2, "m/two"),
            page(1, 1, "g/new", "m/one", full=True),
            page(1, 3, "m/three"),
            page(2, 2, "m/gap"),
            page(3, 1, "m/two"),
        ]
        * 2,
        fetch_responses=[
            duplicate_response,
            duplicate_response,
            response("j/stray", body="[]"),
            response("d/late", status_code=None),
        ],
        site_builds=[
            *(
                make_site_build(build_no, row_count)
                for build_no, row_count in enumerate(
                    [1_000, 2_000, 4_001, 4_001, None, 0, 5_000]
                )
            ),
            make_site_build(8, 1) | {"manifest": "{}"},
            make_site_build(9, 1)
            | {
                "manifest": '{"files": null}',
                "build_meta": '{"generated_at": "noon", "Path": 1}',
            },
            make_site_build(10, 1) | {"manifest": None, "build_meta": "[]"},
        ],
        export_files=[
            {
                "folder_id": 1,
                "file_name": "repo_top.csv",
                "content": 'topic,Email\n"a\r\nb",DEBUGdebug',
            },
            {"folder_id": 1, "file_name": "Site_KPIs.csv", "content": ""},
            {
                "folder_id": 2,
                "file_name": "build_meta.json",
                "content": '{"build_id": "\N{SNOWMAN}", "worker": null}',
            },
        ],
    )


@pytest.mark.parametrize("seed", range(2))
@pytest.mark.parametrize(
    "name",
    [
        "search_results_flatten",
        "fetch_snapshots",
        "late_snapshot_audit",
        "topic_summary",
        "kpi_backfill_monthly",
        "repo_attribute_history",
        "repo_lineage_groups",
        "check_volume",
        "growth_guard",
        "noop_detect",
    ],
)
def test_matches_reference_sql_on_random_tables(spark, tables, name, seed):
    input_dir = tables(**generate_random_tables(seed))
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, input_dir),
        sql_connection(input_dir),
        load_sql(name),
    )

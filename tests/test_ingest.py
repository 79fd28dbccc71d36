"""Test ingestion: the catalog, discovery, fetching, the landing zone and loading."""

import json
from datetime import date

import pytest

from starledger.defaults import AS_OF, HOST
from starledger.ingest import discovery, documents, queries
from starledger.ingest.catalog import Catalog, parse_urls
from starledger.ingest.fetch import FailureReportStore, fetch
from starledger.ingest.landing import LandingZone
from starledger.models.history import CurrentState, SnapshotHistory
from starledger.models.staging import STAGED_COLUMNS, stage
from starledger.plain_sql import load_sql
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
    collect_dicts,
    read_data_files,
    collect_sorted_rows,
    sql_connection,
    values,
)


def test_parse_urls_extracts_owner_and_repo_or_rejects(spark):
    cases = {
        "HTTPS://www.forge.example//a//b.git/?from=x/y": ("a", "b.git", None),
        "//forge.example/a b/c;d#e/f": ("a b", "c;d", None),
        url("a/b/issues"): (None, None, "malformed"),
        url("a/b") + url("c/d"): (None, None, "malformed"),
        url("a/forge.example"): (None, None, "malformed"),
        url("a?b=/c"): (None, None, "invalid"),
        "https://Forge.example/a/b": (None, None, "invalid"),
        "https://forge.example:443/a/b": (None, None, "invalid"),
        "forge.example/a/b": (None, None, "invalid"),
    }
    parsed_df = parse_urls(make_df(spark, "catalog_urls", catalog(*cases)), HOST)
    assert [row[2:] for row in collect_sorted_rows(parsed_df)] == list(cases.values())


def test_catalog_file_supports_mixed_line_endings_and_custom_host(spark, tmp_path):
    path = tmp_path / "urls.csv"
    path.write_bytes(
        b'note,url\r\nx,https://code.test/a/b\n\r\n"y,\nz"," https://code.test/c/d\r\n"\r\n,junk'
    )
    parsed_df = queries.repo_url_parse(
        spark, str(tmp_path), host="code.test", csv_file=str(path)
    )
    assert collect_sorted_rows(parsed_df, "line_no", "repo", "reject_reason") == [
        (1, "b", None),
        (3, "d", None),
        (4, None, "invalid"),
    ]


def test_discovery_appends_in_order_reports_failures_and_is_idempotent(spark, tmp_path):
    repo_catalog = Catalog(spark, str(tmp_path))
    repo_catalog.follow(
        make_df(
            spark,
            "catalog_urls",
            catalog(f" {url('old/a')}\n", None, 'no, "url"', url("old/a")),
        )
    )
    files_before = read_data_files(tmp_path)
    pages = [
        page(2, 1, "new/a", "new/z", full=True),
        page(2, 2, "lost/a", full=True, status_code=403),
        page(2, 3, "lost/b"),
        page(1, 1, "new/z", "old/a", "old/A "),
        page(1, 2, "lost/c"),
    ]
    result = discovery.discover(make_df(spark, "search_pages", pages), repo_catalog)
    assert result.counters == {"found": 4, "added": 3, "existed": 1, "failed_pages": 1}
    assert collect_sorted_rows(result.failed_pages) == [(2, 2, 403)]
    assert (
        discovery.discover(
            make_df(spark, "search_pages", pages), repo_catalog
        ).counters["added"]
        == 0
    )
    expected = [
        url("old/a"),
        'no, "url"',
        url("old/a"),
        url("new/z"),
        url("old/A "),
        url("new/a"),
    ]
    assert collect_sorted_rows(repo_catalog.lines()) == list(
        enumerate(expected, start=1)
    )
    assert files_before.items() <= read_data_files(tmp_path).items()


def test_discovery_creates_missing_catalog(spark, tmp_path):
    discovery.discover(
        make_df(spark, "search_pages", []), Catalog(spark, str(tmp_path))
    )
    assert list(read_data_files(tmp_path).values()) == [b"url\r\n"]


def test_pagination_stops_at_first_missing_page(spark):
    pages = [
        page(1, page_no, f"a/{page_no}", full=True)
        for page_no in range(2_600)
        if page_no != 2_345
    ]
    results_df = discovery.extract_result_urls(
        discovery.parse_pages(make_df(spark, "search_pages", pages))
    )
    assert sorted(values(results_df.select("page_no"))) == list(range(1, 2_345))


def test_non_object_items_are_kept_as_null_urls(spark):
    body = json.dumps(
        {
            "items": [1, "x", None, {"html_url": "found"}, {"html_url": None}, []],
            "total_count": 6,
        }
    )
    pages_df = discovery.parse_pages(
        make_df(spark, "search_pages", [page(1, 1, body=body)])
    )
    assert collect_sorted_rows(pages_df, "is_failed", "urls") == [
        (False, [None, None, None, "found", None, None])
    ]


def test_search_filters_by_topic_and_min_stars(spark):
    matching_repo = {
        "archived": False,
        "fork": False,
        "stargazers_count": 50,
        "topics": ["etl"],
        "pushed_at": at("2026-04-05"),
    }
    overrides = [
        {},
        {"stargazers_count": 9},
        {"topics": None},
        {"pushed_at": at("2026-04-04T23:59")},
        {"fork": True},
    ]
    candidates_df = make_df(
        spark,
        "search_candidates",
        [matching_repo | override | {"id": n} for n, override in enumerate(overrides)],
    )
    assert values(
        discovery.search_repositories(
            candidates_df, AS_OF, topic="etl", min_stars=10, days_back=30
        ).select("id")
    ) == [0]


def test_fetch_skips_existing_snapshots_unless_forced(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    catalog_df = make_df(
        spark,
        "catalog_urls",
        catalog(url("a/ok"), url("a/ok/"), url("a/gone"), url("a/gone"), "junk"),
    )
    responses = [
        response("a/ok", "2026-05-02T09:00", 2),
        response("a/ok", "2026-05-02T08:00", 1),
        response("a/gone", status_code=404),
        response("a/gone", run_date=date(2026, 4, 30)),
        response("b/unlisted", stars=3),
    ]

    def run_fetch(**options):
        return fetch(
            catalog_df,
            make_df(spark, "fetch_responses", responses),
            landing,
            run_date=date(2026, 5, 31),
            host=HOST,
            **options,
        )

    def read_landed_stars():
        return sorted(
            json.loads(text)["stargazers_count"]
            for text in values(landing.documents().select("data_json"))
        )

    first_run = run_fetch()
    assert first_run.counters == {
        "total": 4,
        "saved": 1,
        "skipped": 3,
        "failed": 2,
        "rejected_lines": 1,
    }
    expected_failures = [
        (30, "http_error", 404, 1),
        (40, "http_error", 404, 1),
        (50, "invalid", None, 0),
    ]
    assert (
        collect_sorted_rows(
            first_run.failures, "line_no", "reason", "status_code", "attempt_count"
        )
        == expected_failures
    )
    assert (run_fetch().counters["saved"], read_landed_stars()) == (0, [1])
    assert (run_fetch(force=True).counters["saved"], read_landed_stars()) == (1, [1, 2])
    assert (run_fetch(only="b/unlisted").counters["total"], read_landed_stars()) == (
        1,
        [1, 2, 3],
    )
    assert {path.parts[0] for path in read_data_files(tmp_path)} == {
        "extract_date=2026-05-01",
        "_receipts",
        "_failures",
    }

    fetch(
        catalog_df,
        make_df(spark, "fetch_responses", responses),
        landing,
        run_date=date(2026, 4, 1),
        host=HOST,
    )
    report_store = FailureReportStore(landing)
    assert collect_sorted_rows(
        report_store.of_month(date(2026, 5, 1))
    ) == collect_sorted_rows(first_run.failures)
    assert collect_sorted_rows(report_store.of_month(date(2026, 4, 1)), "reason") == [
        ("invalid",),
        ("not_logged",),
        ("not_logged",),
    ]


def test_pending_fetches_supports_force_and_only_options(spark, tables):
    input_dir = tables(
        catalog_urls=catalog(url("a/done"), url("a/due")),
        snapshot_files=[make_snapshot_file("a/done", "2026-05-02")],
    )
    assert collect_sorted_rows(
        queries.pending_fetches(spark, input_dir, force=True), "repo"
    ) == [("done",), ("due",)]
    assert collect_sorted_rows(
        queries.pending_fetches(spark, input_dir, only="b/c"), "owner", "repo"
    ) == [("b", "c")]
    with pytest.raises(ValueError, match="OWNER/REPO"):
        queries.pending_fetches(spark, input_dir, only="b")


def test_each_successful_response_is_landed_exactly_once(
    spark, data_dir, tables, tmp_path
):
    edge_case_body = '{\r\n "n": 1.10, "big": 123456789012345678901234567890, "text": "},\\"data\\":\\n\N{LINE SEPARATOR}"\n}'
    responses = [
        *read_rows(data_dir, "fetch_responses"),
        response('o},"data":/r\n', "2026-05-04T07:08:09.9", body=edge_case_body),
    ]
    input_dir = tables(fetch_responses=responses)
    queries.snapshot_envelope(spark, input_dir, target=str(tmp_path))
    landed_rows = collect_dicts(
        queries.snapshot_envelope(spark, input_dir, target=str(tmp_path))
    )

    expected = {}
    for row in responses:
        if (row["status_code"] or 999) < 400 and (
            body := brute_force.parse_json_object(row["body"])
        ) is not None:
            meta = {
                "entity": "repository",
                "owner": row["owner"],
                "repo": row["repo"],
                "full_name": f"{row['owner']}/{row['repo']}",
                "run_date": f"{row['run_date']:%Y-%m-01}",
                "fetched_at": f"{row['fetched_at']:%Y-%m-%dT%H:%M:%SZ}",
            }
            expected[row["response_id"]] = (meta, body)
    lines = [
        line
        for path in tmp_path.glob("extract_date=*/*/part-*")
        for line in path.read_bytes().splitlines()
    ]
    written_documents = [json.loads(line) for line in lines]
    expected_documents = [
        {"_meta": meta, "data": body} for meta, body in expected.values()
    ]
    assert sorted(written_documents, key=repr) == sorted(expected_documents, key=repr)
    assert len(landed_rows) == len(written_documents) == len(expected)
    for row in landed_rows:
        meta, body = expected[row["response_id"]]
        assert {key: row[f"meta_{key}"] for key in meta} == meta
        assert (json.loads(row["data_json"]), row["data_key_count"]) == (
            body,
            len(body),
        )


def test_json_normalize_flattens_all_fields(spark, data_dir):
    contents = {
        row["file_id"]: row["content"] for row in read_rows(data_dir, "snapshot_files")
    }
    flattened_df = queries.json_normalize(spark, data_dir)
    assert len(flattened_df.columns) == 1 + 135
    for row in collect_dicts(flattened_df):
        document = brute_force.parse_json_object(contents[row.pop("file_id")]) or {}
        row |= {
            name: text and json.loads(text)
            for name, text in row.items()
            if name.endswith("_json")
        }
        assert row == {
            name: brute_force.extract_flat_value(document, name, dtype)
            for name, dtype in flattened_df.dtypes[1:]
        }


def test_missing_and_mistyped_fields_get_defaults(spark):
    files = [
        make_snapshot_file(
            "a/a", stars="many", license=None, topics=None, owner=[], has_wiki="n/a"
        ),
        make_snapshot_file(
            "a/b", stars=-1, license={"url": None}, topics=["x", None], has_wiki=True
        ),
        make_snapshot_file(
            "a/c",
            stars=2**70,
            license="MIT",
            topics="x",
            owner="",
            template={"has_wiki": True},
        ),
    ]
    staged_df = documents.stage_files(make_df(spark, "snapshot_files", files))
    assert collect_sorted_rows(
        staged_df,
        "meta_repo",
        "stargazers_count",
        "license_url",
        "topics",
        "owner_login",
        "has_wiki",
    ) == [
        ("a", 0, "", [], "", False),
        ("b", 0, None, ["x", ""], "a", True),
        ("c", 0, "", [], "", False),
    ]


def test_string_columns_accept_only_json_strings(spark):
    files = [
        make_snapshot_file(
            "a/a", language={"a": 1}, topics=["x", 5, {"k": 1}], license={"url": 7}
        ),
        make_snapshot_file(
            "a/b", language='{"a":1}', topics=["5"], license={"url": "7"}
        ),
    ]
    staged_df = documents.stage_files(make_df(spark, "snapshot_files", files))
    assert collect_sorted_rows(staged_df, "language", "topics", "license_url") == [
        ("", ["x", "", ""], ""),
        ('{"a":1}', ["5"], "7"),
    ]


def test_invalid_field_value_does_not_affect_other_fields(spark):
    # Synthetic values of every JSON type, deliberately placed in fields that expect another type.
    edge_case_values = [
        '""',
        '"x"',
        "1.5",
        "1e999",
        "-1",
        "9" * 30,
        "true",
        "null",
        "[]",
        "[1, [{}]]",
        '{"a": 1, "a": [2]}',
    ]
    templates = [
        f'"{key}": %s'
        for key in ("id", "fork", "language", "pushed_at", "topics", "owner", "license")
    ]
    templates += [
        '"topics": ["a", %s]',
        '"owner": {"id": %s}',
        '"license": {"url": %s, "key": "k"}',
    ]
    meta = '"_meta": {"entity": "repository", "fetched_at": "2026-04-20T10:00:00Z"}'
    contents = [
        f'{{"data": {{{template % value}, "size": 7}}, {meta}}}'
        for template in templates
        for value in edge_case_values
    ]
    files = [
        make_snapshot_file("a/a") | {"file_id": file_id, "content": text}
        for file_id, text in enumerate(contents)
    ]
    sizes = dict(
        collect_sorted_rows(
            documents.stage_files(make_df(spark, "snapshot_files", files)),
            "arrival_no",
            "size",
        )
    )
    assert [
        text for file_id, text in enumerate(contents) if sizes.get(file_id) != 7
    ] == []


def test_schema_drift_reports_unknown_and_mistyped_fields(spark, tables):
    files = [
        make_snapshot_file(
            "a/a", stars="many", license=None, topics=[], score=1, nothing=None
        ),
        make_snapshot_file("a/b", stars=5, has_wiki="n/a", score=1.5, parent={"id": 1}),
        make_snapshot_file("a/cut") | {"content": '{"data": {"other": 1'},
    ]
    first_id = files[0]["file_id"]
    second_id = files[1]["file_id"]
    assert collect_sorted_rows(
        queries.payload_drift(spark, tables(snapshot_files=files))
    ) == [
        ("has_wiki", "string", "mistyped", 1, second_id),
        ("parent", "object", "unknown", 1, second_id),
        ("score", "number", "unknown", 2, first_id),
        ("stargazers_count", "string", "mistyped", 1, first_id),
    ]


def test_initial_load_keeps_latest_document_per_repo_and_month(
    spark, data_dir, tmp_path
):
    queries.load_snapshot_history(spark, data_dir, target=str(tmp_path))
    history_df = queries.load_snapshot_history(spark, data_dir, target=str(tmp_path))
    assert tuple(history_df.columns) == STAGED_COLUMNS
    rejected_ids = {
        row[0]
        for row in sql_connection(data_dir)
        .sql(load_sql("rejected_snapshot_files"))
        .fetchall()
    }
    versions = []
    for file in read_rows(data_dir, "snapshot_files"):
        if file["file_id"] not in rejected_ids:
            row = {
                name: brute_force.extract_flat_value(
                    json.loads(file["content"]), name, dtype
                )
                for name, dtype in history_df.dtypes
            }
            row["meta_snapshot_month"] = row["meta_fetched_at"].date().replace(day=1)
            versions.append((row["meta_fetched_at"], file["file_id"], row))

    def get_dedup_key(row):
        return row["meta_snapshot_month"], row["meta_owner"], row["meta_repo"]

    latest_by_key = {get_dedup_key(row): row for *_, row in sorted(versions)}
    assert sorted(collect_dicts(history_df), key=get_dedup_key) == sorted(
        latest_by_key.values(), key=get_dedup_key
    )


def test_loads_snapshot_files_from_directory(spark, tmp_path):
    root = tmp_path / "raw data"
    ignored_file = make_snapshot_file("a/stray")
    for file in [
        make_snapshot_file("a/b%20c", stars=1),
        make_snapshot_file("a/d", stars=2),
        make_snapshot_file("_x/e", stars=3),
        make_snapshot_file(".y/f", stars=4),
        ignored_file | {"file_path": ignored_file["file_path"] + ".tmp"},
    ]:
        (root / file["file_path"]).parent.mkdir(parents=True)
        (root / file["file_path"]).write_text(file["content"])
    history_df = queries.load_snapshot_history(spark, str(tmp_path), folder=str(root))
    assert collect_sorted_rows(history_df, "meta_full_name", "stargazers_count") == [
        (".y/f", 4),
        ("_x/e", 3),
        ("a/b%20c", 1),
        ("a/d", 2),
    ]


def make_staged_df(spark, *rows):
    return stage(make_df(spark, "repo_snapshots", list(rows)))


def test_incremental_load_appends_only_rows_after_watermark(
    spark, tmp_path, stopped_at
):
    history = SnapshotHistory(spark, f"{tmp_path}/history")
    history.load(
        make_staged_df(
            spark, snapshot("a/a", "2026-03-10", 1), snapshot("a/a", "2026-04-10", 2)
        )
    )
    march_files = read_data_files(
        tmp_path / "history" / "meta_snapshot_month=2026-03-01"
    )
    batch_df = make_staged_df(
        spark,
        snapshot("a/late", "2026-04-10", 9),
        snapshot("a/a", "2026-04-11", 3),
        snapshot("a/a", "2026-05-01", 4),
    )
    with stopped_at("history"):
        history.load(batch_df)
    history.load(batch_df)
    history.load(batch_df)
    assert sorted(values(history.read().select("stargazers_count"))) == [1, 2, 3, 4]
    assert (
        march_files
        and read_data_files(tmp_path / "history" / "meta_snapshot_month=2026-03-01")
        == march_files
    )
    history.compact()
    assert sorted(values(history.read().select("stargazers_count"))) == [1, 3, 4]


def test_merge_is_atomic_and_ignores_stale_updates(spark, tmp_path, stopped_at):
    state = CurrentState(spark, f"{tmp_path}/state")
    state.merge(
        make_staged_df(
            spark,
            snapshot("a/tie", "2026-04-10", 1),
            snapshot("a/newer", "2026-04-10", 2),
        )
    )
    batch_df = make_staged_df(
        spark,
        snapshot("a/tie", "2026-04-10", 3),
        snapshot("a/newer", "2026-04-09", 4),
        snapshot("a/new", "2020-01-01", 5),
    )
    with stopped_at("state"):
        state.merge(batch_df)
    assert sorted(values(state.read().select("stargazers_count"))) == [1, 2]
    assert collect_sorted_rows(state.merge(batch_df)) == [
        ("a/new", "inserted"),
        ("a/tie", "updated"),
    ]
    state.merge(batch_df)
    assert sorted(values(state.read().select("stargazers_count"))) == [2, 3, 5]
    assert tuple(state.read().columns) == STAGED_COLUMNS

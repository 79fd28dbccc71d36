"""Random input tables with low-cardinality values, so that ties, duplicates, gaps and boundary cases are common."""

import json
import random
from datetime import date, timedelta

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

_NAMES = [
    f"{owner}/{repo}"
    for owner in ("a", "A", "\N{SNOWMAN}")
    for repo in ("x", "y", "x.git", "z z")
]
_MONTHS = ["2025-11", "2025-12", "2026-01", "2026-03", "2026-04"]
_DAY_TIME_SUFFIXES = [
    "01T00:00:00",
    "15T12:00:00",
    "15T12:00:00.000001",
    "30T23:59:59.999999",
]


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def generate_rows(factory, count):
        return [factory() for _ in range(count)]

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 3)
        return rng.sample(rows, len(rows))

    def make_random_snapshot():
        fetched_at = f"{pick(*_MONTHS)}-{pick(*_DAY_TIME_SUFFIXES)}"
        recent_pushed_at = pick(at(fetched_at), at("2026-05-05T23:00")) - timedelta(
            days=pick(-1, 0, 29, 30, 31, 90, 91, 180, 181)
        )
        return snapshot(
            pick(*_NAMES),
            fetched_at,
            pick(0, 0, 1, 12, 25, 2**45),
            forks_count=pick(0, 3),
            open_issues_count=pick(0, 2),
            id=pick(0, 0, 2**62 + rng.randrange(25)),
            language=pick("", "Unknown", "Go", "go"),
            topics=rng.choices(["", "p", "q", "Q", "no_topic"], k=pick(0, 1, 3)),
            organization_login=pick("", "", "a", "org"),
            archived=pick(False, False, True),
            pushed_at=pick(
                None,
                recent_pushed_at,
                recent_pushed_at,
                recent_pushed_at,
                at("9999-12-01"),
                at("1500-01-01"),
            ),
            landed_at=at(fetched_at) + timedelta(days=pick(0, 0, 1, 45)),
        )

    def make_random_snapshot_file():
        return make_snapshot_file(
            pick(*_NAMES, "new/one"),
            f"2026-{pick('04', '05')}-{pick(*_DAY_TIME_SUFFIXES)}{pick('Z', '', '+01:00')}",
        )

    def make_random_response():
        row = response(
            pick(*_NAMES),
            f"2026-05-{pick(*_DAY_TIME_SUFFIXES)}",
            status_code=pick(200, 200, 304, 403, 404, 500, None),
        )
        return row | {
            "run_date": pick(date(2026, 4, 30), date(2026, 5, 31)),
            "body": pick("{}", "{}", "{", "1", None),
        }

    def make_random_site_build(build_number):
        row = make_site_build(
            build_number, 0, pick("/a", "/a", "/b"), passed=pick(True, True, None)
        )
        entries = [
            {
                "path": path,
                "sha256": pick("1", "1", "2"),
                "content_type": pick("text/csv", "text/csv", "text/plain"),
            }
            | {
                "size_bytes": pick(0, 262_144, 524_288, 524_289, 2**25),
                "row_count": pick(None, 0, 1_000, 2_001, 5_001),
            }
            for path in rng.sample(
                ["repo_top.csv", "other.csv", "manifest.json"], pick(0, 1, 2, 3)
            )
        ]
        return row | {
            "manifest": json.dumps({"files": entries})[: pick(None, None, None, -1)]
        }

    pages = [
        page(
            search_index,
            page_number,
            *rng.choices([*_NAMES, "new/two"], k=pick(0, 2)),
            full=pick(True, True, False),
        )
        | {"status_code": pick(200, 200, 200, 200, 403)}
        for search_index in range(8)
        for page_number in rng.sample([0, 1, 2, 3, 2**63 - 1], 4)
    ]
    return {
        "repo_snapshots": add_duplicates_and_shuffle(
            generate_rows(make_random_snapshot, 70)
        ),
        "snapshot_files": generate_rows(make_random_snapshot_file, 15),
        "fetch_responses": add_duplicates_and_shuffle(
            generate_rows(make_random_response, 60)
        ),
        "catalog_urls": catalog(
            *generate_rows(
                lambda: url(pick(*_NAMES)) + pick("", "", "/", " ", "/deep"), 12
            )
        ),
        "search_pages": add_duplicates_and_shuffle(pages),
        "site_builds": [
            make_random_site_build(build_number) for build_number in range(-5, 60)
        ],
    }

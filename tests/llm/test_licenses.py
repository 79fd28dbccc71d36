"""Tests for license detection."""

import textwrap

import pytest

from starledger.llm import queries
from starledger.llm.known_licenses import LICENSE_TEXTS
from starledger.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    row_counter,
    make_corpus_df,
    generate_text,
)
from tests.support import collect_dicts

MIT = LICENSE_TEXTS["MIT"]

# The copyright holders are fictional.
CASES = {
    "verbatim": (MIT, "MIT", ["MIT"]),
    "title and copyright": (
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2031 Ada Example\r\n\r\n{MIT}",
        "MIT",
        ["MIT"],
    ),
    "case and spelling": (
        MIT.upper().replace("SUBLICENSE", "sub-licence").replace(" AND ", " & "),
        "MIT",
        ["MIT"],
    ),
    "wrapped in a comment": (
        textwrap.indent(textwrap.fill(MIT, 18, break_long_words=False), " * "),
        "MIT",
        ["MIT"],
    ),
    "other list marks": (
        "© 2031 Example Ltd.\nAll rights reserved.\n"
        + LICENSE_TEXTS["BSD-2-Clause"].replace("1.", "*").replace("2.", "*"),
        "BSD-2-Clause",
        ["BSD-2-Clause"],
    ),
    "one clause more": (
        LICENSE_TEXTS["BSD-3-Clause"].replace("HOLDER OR", "OWNER OR"),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    "one word changed": (
        MIT.replace("without restriction", "with restriction"),
        None,
        [],
    ),
    "a sentence added": (f"{MIT} Use it for good.", None, []),
    "a header": (
        f"{LICENSE_TEXTS['GPL-3.0']}\n\n{generate_text(1, 50)}",
        None,
        ["GPL-3.0"],
    ),
    "notices": (
        f"{generate_text(2, 9_000)}\nReleased under the MIT licence!\n// SPDX-License-Identifier: Apache-2.0",
        None,
        ["Apache-2.0", "MIT"],
    ),
    **{
        f"{name} before prose": (f"{text}\n\n{generate_text(3, 50)}", None, [name])
        for name, text in LICENSE_TEXTS.items()
    },
    "a comment amid code": (
        f"größe = 1\n{textwrap.indent(MIT, '# ')}\nprint(größe)",
        None,
        ["MIT"],
    ),
    "two licences": (
        f"{LICENSE_TEXTS['ISC']}\n{textwrap.fill(MIT, 18, break_long_words=False)}",
        None,
        ["ISC", "MIT"],
    ),
    "a clause put in": (
        MIT.replace("\n\n", "\n\nUse it for good.\n\n", 1) + "\n\nimport os",
        None,
        [],
    ),
    "a denial": ("This is not released under the MIT License.", None, []),
}


@pytest.fixture(scope="module")
def scanned(spark) -> list[dict]:
    documents = [
        (100 + index, text) for index, (text, _, _) in enumerate(CASES.values())
    ]
    return collect_dicts(
        scan_licenses(make_corpus_df(spark, [*documents, *EDGE_CASE_DOCUMENTS]))
    )


@pytest.mark.parametrize("number, name", list(enumerate(CASES)))
def test_matches_only_equivalent_license_text(scanned, number, name):
    (row,) = (row for row in scanned if row["doc_id"] == 100 + number)
    assert (row["license_id"], row["license_ids"]) == CASES[name][1:]


def test_edge_case_documents_are_deduplicated_and_match_no_license(scanned):
    edge_case_rows = [
        row for row in scanned if row["doc_id"] in dict(EDGE_CASE_DOCUMENTS)
    ]
    assert len(edge_case_rows) == len(set(EDGE_CASE_DOCUMENTS))
    assert not any(row["license_id"] or row["license_ids"] for row in edge_case_rows)


def test_custom_licenses_with_ties_and_blank_texts(spark):
    license_rows = [
        ("b", "Do as you please."),
        ("a", "DO AS YOU PLEASE"),
        ("blank", "..."),
        ("none", None),
    ]
    licenses_df = spark.createDataFrame(license_rows, "license_id string, text string")
    docs_df = make_corpus_df(spark, [(1, "do as\nyou please"), (2, "")])
    assert row_counter(scan_licenses(docs_df, licenses_df), "doc_id", "license_id") == {
        (1, "a"): 1,
        (2, None): 1,
    }
    assert scan_licenses(make_corpus_df(spark, []), licenses_df).isEmpty()
    assert row_counter(scan_licenses(docs_df, licenses_df.limit(0)), "license_id") == {
        (None,): 2
    }


def test_license_scan_query_detects_all_mit_notices(spark, small_dir):
    texts = dict(queries.documents(spark, small_dir).select("doc_id", "text").collect())
    licenses_by_doc = {
        row["doc_id"]: row["license_ids"]
        for row in collect_dicts(queries.license_scan(spark, small_dir))
    }
    assert licenses_by_doc.keys() == texts.keys()
    assert {
        doc_id for doc_id in licenses_by_doc if "MIT" in licenses_by_doc[doc_id]
    } == {doc_id for doc_id in texts if "the MIT License" in texts[doc_id]}

"""Test column expressions against Python's built-in parsers and formatters."""

import random
import struct

from pyspark.sql.functions import transform

from starledger.functions import csv_text, metrics, times
from starledger.functions.text import count_occurrences, strip
from tests import brute_force
from tests.builders import at, make_df, snapshot
from tests.support import evaluate_column_function, values


def test_parse_time_reads_iso_8601_and_defaults_to_utc(spark):
    valid_inputs = [
        "2026-03-08T02:30:00",
        "2026-03-04 05:06:07.5",
        "2026-03-04T05:06:07.123456789Z",
        "2026-03-04T05:06:07+05:30",
        "2026-03-04T05:06:07-0330",
        "2026-03-04T05:06+02",
        "2026-03-04T05:06",
        "2026-03-04",
        "20260304T050607Z",
        "2026-03-04T05:06:07,25+01:00",
    ]
    invalid_inputs = [
        None,
        "",
        "soon",
        "now",
        "1772600767",
        "2026",
        "05:06:07",
        "2026-02-30T00:00:00Z",
        "2026-03-04T05:06:07Z\n",
    ]
    expected = [*map(brute_force.instant, valid_inputs), *[None] * len(invalid_inputs)]
    assert (
        evaluate_column_function(spark, times.parse_time, valid_inputs + invalid_inputs)
        == expected
    )


def test_format_time_writes_utc_and_omits_zero_fractional_seconds(spark):
    timestamps = [
        at("2026-03-08T02:30"),
        at("2026-03-04T05:06:07.00012"),
        at("1969-12-31T23:59:59.5"),
        None,
    ]
    assert evaluate_column_function(
        spark, times.format_time, timestamps, "timestamp"
    ) == [
        "2026-03-08T02:30:00Z",
        "2026-03-04T05:06:07.000120Z",
        "1969-12-31T23:59:59.500000Z",
        None,
    ]


def test_plain_decimal_uses_shortest_representation(spark):
    rng = random.Random(1)
    numbers = [
        0.0,
        5279.0,
        -2.5,
        1e7,
        12345678.5,
        1e-7,
        0.1 + 0.2,
        2e23,
        2.0**62,
        2.0**53 + 2,
        1e-300,
    ]
    numbers += [rng.randrange(10**9) / rng.randrange(1, 10**4) for _ in range(3_000)]
    assert evaluate_column_function(
        spark, csv_text.plain_decimal, numbers, "double"
    ) == [brute_force.csv_line([n]) for n in numbers]


def test_plain_decimal_round_trips_doubles(spark):
    rng = random.Random(2)
    numbers = [
        struct.unpack("d", struct.pack("Q", rng.randrange(0x7FF << 52)))[0]
        for _ in range(3_000)
    ]
    formatted = evaluate_column_function(
        spark, csv_text.plain_decimal, numbers, "double"
    )
    assert [float(text) for text in formatted] == numbers
    assert set("".join(formatted)) <= set("0123456789.")


def test_csv_formatting_and_parsing_match_standard_library(spark):
    rng = random.Random(3)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\r",
        "\n",
        "\r\n",
        "\\",
        "\N{LINE SEPARATOR}",
        "\N{GRINNING FACE}",
        "null",
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(400)
    ]
    lines = [brute_force.csv_line(row) for row in rows]

    def format_row(row):
        return csv_text.join_fields(csv_text.quote(row[index]) for index in range(3))

    def parse_csv(content):
        return transform(
            csv_text.split_records(content),
            lambda record: csv_text.parse_field_names(record),
        )

    assert evaluate_column_function(spark, format_row, rows, "array<string>") == lines
    contents = ["\r\n".join(lines) + "\r\n", "\n".join(lines), ""]
    assert evaluate_column_function(spark, parse_csv, contents) == [rows, rows, []]


def test_large_csv_record_does_not_overflow_stack(spark):
    text = 'a "b", c\n' * 100_000

    def extract_second_field(content):
        return csv_text.unquote(
            csv_text.split_fields(csv_text.split_records(content)[0])[1]
        )

    assert evaluate_column_function(
        spark, extract_second_field, [brute_force.csv_line(["x", text])]
    ) == [text]


def test_strip_removes_ascii_and_unicode_whitespace(spark):
    texts = ["\t a b \r\n", "\N{NO-BREAK SPACE}a\N{IDEOGRAPHIC SPACE}", " \n", "a"]
    assert evaluate_column_function(spark, strip, texts) == [
        text.strip() for text in texts
    ]


def test_count_occurrences_ignores_overlapping_matches(spark):
    assert evaluate_column_function(
        spark,
        lambda text: count_occurrences(text, "aba"),
        ["ababa", "abaaba", "a_a", ""],
    ) == [1, 2, 0, 0]


def test_freshness_bounds_are_inclusive(spark):
    days = [None, -1, 30, 31, 90, 91, 180, 181]
    expected = ["unknown", "active", "active", "warm", "warm", "stale", "stale", "cold"]
    assert (
        evaluate_column_function(spark, metrics.freshness_bucket, days, "int")
        == expected
    )


def test_maturity_score_ranges_from_zero_to_seven(spark):
    all_signals = {"license_name": "MIT", "homepage": " "} | dict.fromkeys(
        ("has_issues", "has_discussions", "has_wiki", "has_pages", "allow_forking"),
        True,
    )
    rows = [
        snapshot("a/a", **all_signals),
        snapshot("a/b", **all_signals, archived=True, disabled=True),
        snapshot("a/c", has_wiki=True, archived=True),
    ]
    assert values(
        make_df(spark, "repo_snapshots", rows).select(metrics.maturity_score())
    ) == [7, 3, 0]

"""Brute-force reference implementations of logic that SQL cannot express, using the standard library's parsers."""

import csv
import io
import json
import re
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

from starledger.defaults import AS_OF
from starledger.publish.datasets import Dataset, Field
from starledger.quality.rules import Rule

INVALID = object()


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def instant(text: object) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return parsed.replace(tzinfo=parsed.tzinfo or UTC).astimezone(UTC)


def extract_flat_value(document: dict, column: str, spark_type: str) -> object:
    """Extract one flattened column from a snapshot document. Raw JSON fields are returned parsed, or '' if missing."""
    data = document.get("data") or {}
    if column.endswith("_json"):
        return data.get(column.removesuffix("_json"), "")
    prefix, _, key = column.partition("_")
    parents = {"meta": document.get("_meta")} | {
        name: data.get(name) for name in ("owner", "license", "organization")
    }
    parent, key = (parents[prefix] or {}, key) if prefix in parents else (data, column)
    value = parent.get(key)
    if column in ("mirror_url", "temp_clone_token", "license_url"):
        return parent.get(key, "")
    match spark_type:
        case "timestamp":
            return instant(value)
        case "bigint":
            return max(value, 0) if type(value) is int else 0
        case "boolean":
            return value is True
        case "string":
            return value or ""
    return value or []


def csv_line(values: list) -> str:
    def format_value(value: object) -> object:
        match value:
            case bool():
                return str(value).lower()
            case float():
                return format(Decimal(repr(value)).normalize(), "f")
            case datetime():
                return value.astimezone(UTC).isoformat().replace("+00:00", "Z")
        return value

    buffer = io.StringIO()
    csv.writer(buffer).writerow(map(format_value, values))
    return buffer.getvalue().removesuffix("\r\n")


def parse_csv_records(content: str) -> tuple[list[str], list[dict | None]]:
    """Return the header and the records as dicts, with None for records that have the wrong number of fields."""
    header, *records = list(csv.reader(io.StringIO(content, newline=""))) or [[]]
    return header, [
        dict(zip(header, fields)) if len(fields) == len(header) else None
        for fields in records
    ]


def parse_csv_value(text: str, field: Field) -> object:
    if field.type_name == "string":
        return text if text or field.is_required else None
    if not text:
        return None
    match field.type_name:
        case "integer" if re.fullmatch(r"[+-]?\d+", text):
            return int(text)
        case "number" if re.fullmatch(r"[+-]?\d+(\.\d+)?", text):
            return float(text)
        case "boolean" if text in ("true", "false"):
            return text == "true"
        case "date" if len(text) == 10 and instant(text):
            return date.fromisoformat(text)
        case "timestamp" if instant(text):
            return instant(text)
    return INVALID


def parse_json_value(value: object, field: Field) -> object:
    match field.type_name, value:
        case _, None:
            return None
        case "boolean", bool() | 0 | 1:
            return bool(value)
        case _, bool():
            return INVALID
        case "integer", int() | float() if value == int(value):
            return int(value)
        case "integer", str() if re.fullmatch(r"[+-]?[0-9]+", value):
            return int(value)
        case "number", int() | float():
            return float(value)
        case "timestamp", str() if instant(value) and re.search("[T ]", value):
            return instant(value)
        case "string" | "date", str():
            return value
    return INVALID


def parse_typed_records(content: str, dataset: Dataset) -> list[dict | None]:
    """Parse the schema columns present in the file, returning None for records with the wrong number of fields."""
    header, records = parse_csv_records(content)
    fields = [field for field in dataset.fields if field.name in header]
    return [
        record
        and {field.name: parse_csv_value(record[field.name], field) for field in fields}
        for record in records
    ]


def count_rule_failures(rows: list[dict], rule: Rule) -> int:
    values = [tuple(row[name] for name in rule.column_names) for row in rows]
    valid_values = [
        value for value in values if None not in value and INVALID not in value
    ]
    if rule.rule_kind == "not_null":
        return len(values) - len(valid_values)
    if rule.rule_kind == "unique":
        return sum(count > 1 for count in Counter(valid_values).values())
    if (
        rule.rule_kind in ("at_least", "accepted_values")
        and rule.bound is None
        and rule.accepted is None
    ):
        return 0
    violates_rule = {
        "accepted_values": lambda value: (
            str(value).lower() if type(value) is bool else value
        )
        not in rule.accepted,
        "at_least": lambda value: value < rule.bound,
        "not_above": lambda value, limit: value > limit,
        "not_future": lambda day: day > AS_OF,
        "month_start": lambda day: day.day != 1,
    }[rule.rule_kind]
    return sum(violates_rule(*value) for value in valid_values)


def simulate_promotions(
    builds: list[dict], rejection_reasons: dict[int, str]
) -> list[tuple]:
    """Process builds in order and return (build_no, output_root, decision, current_build_no, no_op) for each."""

    def exceeds_growth_limit(
        old_entry: dict, new_entry: dict, metric: str, tolerance: int
    ) -> bool:
        before = old_entry.get(metric) or 0
        after = new_entry.get(metric) or 0
        return before > 0 and after > max(2 * before, before + tolerance)

    current_by_site, decisions = {}, []
    for build in sorted(builds, key=lambda build: build["build_no"]):
        build_no = build["build_no"]
        site = build["output_root"]
        files = (parse_json_object(build["manifest"]) or {}).get("files") or []
        new_files = {
            entry["path"]: entry
            for entry in files
            if entry["content_type"] == "text/csv"
        }
        new_files = {
            path: {key: entry.get(key) for key in ("sha256", "size_bytes", "row_count")}
            for path, entry in new_files.items()
        }
        current_build_no, old_files = current_by_site.get(site, (None, None))
        has_excessive_growth = any(
            exceeds_growth_limit(
                old_files[path], new_files[path], "size_bytes", 262_144
            )
            or exceeds_growth_limit(
                old_files[path], new_files[path], "row_count", 1_000
            )
            for path in new_files.keys() & (old_files or {}).keys()
        )
        decision = rejection_reasons.get(build_no) or (
            "growth" if has_excessive_growth else "promoted"
        )
        if decision == "promoted":
            current_build_no, current_by_site[site] = build_no, (build_no, new_files)
        decisions.append(
            (
                build_no,
                site,
                decision,
                current_build_no,
                decision == "promoted" and new_files == old_files,
            )
        )
    return decisions

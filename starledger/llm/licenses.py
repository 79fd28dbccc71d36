"""License detection by canonical digest lookup.

Copies of a license can differ in case, punctuation, line wrapping, list numbering, copyright lines and spelling.
Canonicalization removes these differences, so detection is a hash join on the digest. Any other change in wording
produces a different digest: there is no fuzzy matching, and therefore no false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    array_union,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from starledger.functions import ColumnOrName, evaluate_once
from starledger.llm.columns import prefix_sums, text_or_empty
from starledger.llm.known_licenses import build_known_licenses
from starledger.operators.joins import skew_aware_join

# Spellings treated as equivalent, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Require a copyright symbol, year or placeholder to avoid matching wrapped prose that starts with "copyright".
_COPYRIGHT_PATTERN = r"(?:copyright:?\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*\d{4}).*(?:\W{1,12}all rights reserved)?"
_LIST_NUMBER_PATTERN = r"\d{1,2}[.)]\h"
_IGNORED_PREFIX_PATTERN = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)


def canonical_digest(text: ColumnOrName) -> Column:
    """Return the hex SHA-256 digest of the canonicalized text. Null is treated as empty."""
    return sha2(_concat_lines_as_bytes(_canonicalize_lines(text)), 256)


def scan_licenses(
    docs_df: DataFrame,
    known_df: DataFrame | None = None,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each full document, and each span of consecutive lines, against `known_df` (`license_id`, `text`).

    Returns `doc_id`, the canonical `digest`, the `license_id` matching the full text (or null), and the sorted
    `license_ids` of all matches, including licenses and notices embedded on their own lines within other text.

    Null and empty texts never match. Rows are deduplicated by id and digest, with null treated as a regular id. If
    several known licenses have the same canonical text, the smallest id is used. Other columns are ignored, empty
    input gives empty output, and texts are never truncated. Only digests are shuffled.
    """
    known_df = (
        build_known_licenses(docs_df.sparkSession) if known_df is None else known_df
    )
    canonical_df = known_df.select(
        "license_id",
        evaluate_once(_concat_lines_as_bytes(_canonicalize_lines("text"))).alias(
            "wording"
        ),
    )
    canonical_df = canonical_df.filter(F.length("wording") > 0)
    lookup_df = canonical_df.groupBy(sha2("wording", 256).alias("unit")).agg(
        F.min("license_id").alias("license_id")
    )
    lines = F.filter(split("canonical", "\n"), lambda line: line != "")
    line_ends = array_join(
        transform("sizes", lambda size: lpad(lit("\n"), size, " ")), ""
    ).cast("binary")
    candidates_df = (
        docs_df.select(
            col(doc_id_col).alias("doc_id"),
            evaluate_once(_canonicalize_lines(text_col)).alias("canonical"),
        )
        .withColumn("sizes", evaluate_once(transform(lines, octet_length)))
        .select(
            "doc_id",
            "sizes",
            evaluate_once(_concat_lines_as_bytes(col("canonical"))).alias("wording"),
        )
        .withColumn("line_ends", evaluate_once(line_ends))
        .select(
            "doc_id",
            evaluate_once(
                array_union(
                    array(sha2("wording", 256)), _candidate_span_digests(canonical_df)
                )
            ).alias("units"),
        )
        .select(
            "doc_id",
            col("units")[0].alias("digest"),
            posexplode("units").alias("place", "unit"),
        )
    )
    is_full_text = col("place") == 0
    return (
        skew_aware_join(candidates_df, lookup_df, "unit", "left")
        .filter(is_full_text | col("license_id").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_full_text, col("license_id"))).alias("license_id"),
            sort_array(collect_set("license_id")).alias("license_ids"),
        )
    )


def _canonicalize_lines(text: ColumnOrName) -> Column:
    """Lowercase, strip copyright lines and list numbers, normalize spelling, and keep only alphanumerics and LFs."""
    text = regexp_replace(lower(text_or_empty(text)), _IGNORED_PREFIX_PATTERN, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _concat_lines_as_bytes(lines: Column) -> Column:
    """Remove newlines from canonical text and cast it to binary, which allows random access by offset."""
    return replace(lines, lit("\n"), lit("")).cast("binary")


def _candidate_span_digests(known_df: DataFrame) -> Column:
    """Return the digests of line spans with the same prefix and length as a known license. No other span can match.

    The expression reads three columns: `wording` (the canonical bytes), `sizes` (the byte length of each line) and
    `line_ends` (a mask with a line feed at the last byte of each line).
    """
    text_length = F.length("wording")
    prefix_length = known_df.agg(F.min(text_length)).first()[0] or 0

    def slice_text(start: Column, length: Column) -> Column:
        return substring("wording", start + 1, length)

    def hash_prefix(start: Column) -> Column:
        return xxhash64(slice_text(start, lit(prefix_length)))

    prefix_rows = (
        known_df.groupBy(hash_prefix(lit(0))).agg(collect_set(text_length)).collect()
    )
    map_entries = ", ".join(
        f"{key}L, array({', '.join(map(str, lengths))})" for key, lengths in prefix_rows
    )
    lengths_by_prefix = expr(f"map({map_entries})").cast("map<bigint, array<int>>")

    def hash_spans_at(start: Column) -> Column:
        lengths = try_element_at(lengths_by_prefix, hash_prefix(start))
        aligned_lengths = F.filter(
            lengths,
            lambda length: substring("line_ends", start + length, 1) == lit(b"\n"),
        )
        return transform(
            aligned_lengths, lambda length: sha2(slice_text(start, length), 256)
        )

    line_starts = array_prepend(prefix_sums(col("sizes")).cast("array<int>"), 0)
    return flatten(array_compact(transform(line_starts, hash_spans_at)))

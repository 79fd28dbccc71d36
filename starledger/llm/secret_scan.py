"""Incremental secret scanning backed by a content-addressed blob ledger.

A blob is a text identified by its SHA-256 hash. The ledger records which rule versions have been applied to each blob
and stores their findings as offsets only. A scan processes only the missing (blob, rule version) pairs, then joins all
findings back to every path and version that contains the blob.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from starledger.functions import let_binding, evaluate_once
from starledger.llm.columns import extract_spans, prefix_sums, text_or_empty
from starledger.operators.joins import skew_aware_join
from starledger.sources.commits import CommitLog
from starledger.sources.scratch import Workspace

_ENTRY_SCHEMA = """
    blob binary, rules array<string>,
    findings array<struct<rule string, start bigint, secret_start bigint, end bigint>>"""


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting secrets. Capture group `group` holds the secret and must end the match.

    Secrets shorter than `min_length` are dropped. The reported span covers the secret, or the entire match if
    `whole_match` is set. Only the secret itself is ever masked.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier derived from the rule definition, so that editing a rule triggers a rescan of every blob."""
        definition = f"{self.group} {self.min_length} {self.whole_match} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        """Return the leftmost non-overlapping matches. End offsets are prefix sums of the gap and match lengths."""
        matches, secrets = (
            regexp_extract_all(text, lit(self.pattern), group)
            for group in (0, self.group)
        )
        offset_deltas = let_binding(
            split(text, self.pattern),
            lambda gaps: transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            ),
        )

        def build_finding(hit: Column, end: Column) -> Column:
            return struct(
                lit(self.version).alias("rule"),
                (end - F.length(hit["reported"])).alias("start"),
                (end - F.length(hit["secret"])).alias("secret_start"),
                end.alias("end"),
            )

        hits = arrays_zip(
            (matches if self.whole_match else secrets).alias("reported"),
            secrets.alias("secret"),
        )
        all_findings = zip_with(hits, prefix_sums(offset_deltas), build_finding)
        valid_findings = F.filter(
            all_findings,
            lambda span: span["end"] - span["secret_start"] >= self.min_length,
        )
        return when(text.rlike(self.pattern), valid_findings).otherwise(array())


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
STANDARD_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=\\]*+(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)


class BlobLedger:
    """Stores scan results under a root directory. Each scan is committed atomically.

    Both `scan` and `redact` return one row per input row, including duplicates and rows with null keys, so empty input
    yields empty output. Null text is treated as the empty blob and has no secrets. Texts are never truncated, duplicate
    texts are scanned only once, and other columns may have any name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Sequence[SecretRule] = STANDARD_RULES,
    ):
        self.spark, self.rules = spark, rules
        self._log = CommitLog(spark, root)

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the rule versions applied (`rules`) and their `findings`."""
        paths = [self._log.root / folder for folder in self._log.head().folders]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def scan(
        self, df: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Return the `keys` columns, such as path and revision, and the `spans` of the secrets in each text.

        Each span has a `kind`, a `start` and an exclusive `end`, with offsets in code points. Spans are sorted by start
        and then by rule order; spans of different kinds may overlap.
        """
        return self._with_spans(df, text).select(
            *(col("row")[key].alias(key) for key in keys), "spans"
        )

    def redact(
        self,
        df: DataFrame,
        text: str = "text",
        mask: str = "[SECRET]",
        length: str | None = None,
    ) -> DataFrame:
        """Replace each contiguous run of secrets in the text with `mask`, preserving all rows and columns.

        `length` optionally names a text length column, which is recomputed for redacted rows.
        """
        row = col("row")
        original_text = col("row")[text]
        spans = col("spans")
        gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
        gap_ends = array_append(spans["start"], F.length(original_text).cast("long"))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        unmasked_spans = F.filter(
            gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, size(spans))
        )
        masked_text = array_join(extract_spans(original_text, unmasked_spans), mask)
        updated_row = row.withField(text, masked_text)
        if length:
            updated_row = updated_row.withField(
                length, F.length(masked_text).cast(df.schema[length].dataType)
            )
        redacted_row = evaluate_once(when(size(spans) > 0, updated_row).otherwise(row))
        return (
            self._with_spans(df, text, "secret_start")
            .select(redacted_row.alias("row"))
            .select("row.*")
        )

    def _with_spans(
        self, df: DataFrame, text: str, start_field: str = "start"
    ) -> DataFrame:
        hashed_df = df.select(
            struct("*").alias("row"),
            unhex(sha2(text_or_empty(text), 256)).alias("blob"),
        )
        self._scan_unseen(
            hashed_df.select("blob", text_or_empty(col("row")[text]).alias("text"))
        )
        joined_df = skew_aware_join(
            hashed_df, self._spans_by_blob(start_field), "blob", "left"
        )
        return joined_df.select("row", coalesce("spans", array()).alias("spans"))

    def _scan_unseen(self, blobs_df: DataFrame) -> None:
        texts_df = blobs_df.dropDuplicates(["blob"])
        rule_versions = lit([rule.version for rule in self.rules])
        if not self._log.head().folders:
            self._record(texts_df.withColumn("rules", rule_versions))
            return
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        missing_rules = array_except(rule_versions, coalesce("seen", array())).alias(
            "rules"
        )
        blob_rules_df = (
            blobs_df.select("blob")
            .distinct()
            .join(scanned_df, "blob", "left")
            .select("blob", missing_rules)
        )
        with Workspace(self.spark) as workspace:
            # Materialize the pending blobs so that Spark knows their size. A small set is joined at the scan, so
            # previously scanned texts are never shuffled. A large set is joined after deduplication, avoiding key skew.
            pending_df = workspace.keep(blob_rules_df.filter(size("rules") > 0))
            if not pending_df.isEmpty():
                self._record(
                    texts_df.join(pending_df.select("blob"), "blob", "left_semi").join(
                        pending_df, "blob"
                    )
                )

    def _record(self, pending_df: DataFrame) -> None:
        """Apply the rule versions listed in each row's `rules` to its `text`, and commit the findings."""
        findings = (
            when(
                array_contains("rules", rule.version), rule.findings(col("text"))
            ).otherwise(array())
            for rule in self.rules
        )
        head = self._log.head()
        folder = f"scan_{head.next_label()}"
        pending_df.select(
            "blob", "rules", concat(*findings).alias("findings")
        ).write.parquet(self._log.root / folder)
        self._log.commit(head, [*head.folders, folder])

    def _spans_by_blob(self, start_field: str) -> DataFrame:
        """Return each blob's spans for the current rules. Findings of older versions stay stored but are excluded."""
        kinds = lit([rule.kind for rule in self.rules])
        rule_position = array_position(
            lit([rule.version for rule in self.rules]), col("rule")
        ).cast("int")

        def build_span(finding: Column) -> Column:
            kind = element_at(kinds, finding["place"])
            return struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        current_df = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("place", rule_position)
            .filter("place > 0")
        )
        sorted_findings = sort_array(
            collect_list(struct(col(start_field).alias("start"), "place", "end"))
        )
        return current_df.groupBy("blob").agg(
            transform(sorted_findings, build_span).alias("spans")
        )

"""Landing zone for raw payloads, each wrapped in an envelope with its fetch metadata."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    input_file_name,
    length,
    lit,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
)

from starledger.functions.times import format_time, run_month, truncate_to_seconds
from starledger.models.staging import ENTITY
from starledger.operators.ranking import first_per_key
from starledger.sources.commits import BatchId
from starledger.sources.scratch import Workspace
from starledger.sources.tables import SideTable, Table

SNAPSHOT_KEY = ("run_month", "owner", "repo")
FETCH_ORDER = ("fetched_at", "response_id")
META_KEYS = ("entity", "owner", "repo", "full_name", "run_date", "fetched_at")

# Quotes inside JSON strings are escaped, so the first occurrence of this delimiter marks the start of the payload.
_PAYLOAD_DELIMITER = '},"data":'
_META_SCHEMA = f"_meta struct<{', '.join(f'{key} string' for key in META_KEYS)}>"
_RECEIPT_SCHEMA = "run_month date, owner string, repo string, fetched_at timestamp, response_id bigint, digest string"


def build_envelope() -> Column:
    """Serialize a successful response as one line of JSON, with metadata in `_meta` and the raw body in `data`."""
    meta = struct(
        lit(ENTITY).alias("entity"),
        "owner",
        "repo",
        concat_ws("/", "owner", "repo").alias("full_name"),
        run_month("run_date").cast("string").alias("run_date"),
        format_time(truncate_to_seconds("fetched_at")).alias("fetched_at"),
    )
    # Line breaks are safe to strip: in valid JSON they can only appear unescaped as whitespace between tokens.
    single_line_body = replace(replace("body", lit("\n")), lit("\r"))
    return concat(
        lit('{"_meta":'), to_json(meta), lit(',"data":'), single_line_body, lit("}")
    )


class LandingZone:
    """Snapshot documents as JSON Lines under `root/extract_date=RUN_MONTH/`, many to a file.

    A file per fetch would mean billions of tiny files. Folders laid out that way can still be loaded, with
    `documents.read_snapshot_folder`. Receipts under `root/_receipts/` tie each document, by its SHA-256, to the
    response that it came from.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(
            spark,
            root,
            schema="value string, extract_date date",
            partition_by="extract_date",
            file_format="text",
        )
        self._receipts = SideTable(self.table, "receipts", _RECEIPT_SCHEMA)

    def receipts(self) -> DataFrame:
        """Return the run month, repository, exact fetch time and ID of each landed response. No documents are read."""
        return self._receipts.read()

    def documents(self) -> DataFrame:
        """Return all landed documents with their raw `content`, `meta`, `data_json` and receipt columns."""
        return self._with_documents(self.receipts())

    def first_fetches(self) -> DataFrame:
        """Return the earliest fetched document per run month and repository, regardless of load order."""
        return self._with_documents(
            first_per_key(self.receipts(), SNAPSHOT_KEY, FETCH_ORDER)
        )

    def documents_since(self, bookmark: int) -> tuple[DataFrame, int]:
        """Return `content` and `load_no` of the documents landed after `bookmark`, and the next bookmark.

        Pass 0 to read from the beginning.
        """
        head = self.table.log.head()
        load_no = regexp_extract(input_file_name(), r"=(\d+)_\w+/[^/]+\z", 1).try_cast(
            "bigint"
        )
        new_lines = self.table.read_added(head, since=bookmark)
        return (
            new_lines.select(col("value").alias("content"), load_no.alias("load_no")),
            head.number,
        )

    def land(
        self, successful_responses: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Atomically append a document and a receipt for each successful response."""
        month = run_month("run_date").alias("run_month")
        with Workspace(self.table.spark) as workspace:
            envelopes = workspace.keep(
                successful_responses.select(
                    month,
                    "owner",
                    "repo",
                    *FETCH_ORDER,
                    build_envelope().alias("value"),
                )
            )
            staged_receipts = self._receipts.stage(
                envelopes.withColumn("digest", sha2("value", 256)).drop("value")
            )
            self.table.append(
                envelopes.select("value", col("run_month").alias("extract_date")),
                batch,
                **staged_receipts,
            )

    def land_missing(self, successful_responses: DataFrame) -> None:
        """Deduplicate the responses by `response_id` and append those not already landed."""
        deduplicated = first_per_key(
            successful_responses, ["response_id"], ["fetched_at"]
        )
        self.land(deduplicated.join(self.receipts(), "response_id", "left_anti"))

    def _with_documents(self, receipts: DataFrame) -> DataFrame:
        """Join receipts to their documents, parsing only the metadata that precedes each payload.

        Documents are deduplicated by digest because different responses can produce identical documents.
        """
        line = col("value")
        meta_prefix = substring_index(line, _PAYLOAD_DELIMITER, 1)
        payload_start = length(meta_prefix) + len(_PAYLOAD_DELIMITER) + 1
        documents = self.table.read().select(
            sha2(line, 256).alias("digest"),
            from_json(concat(meta_prefix, lit("}}")), _META_SCHEMA)["_meta"].alias(
                "meta"
            ),
            substring(line, payload_start, length(line) - payload_start).alias(
                "data_json"
            ),
            line.alias("content"),
        )
        return receipts.join(documents.dropDuplicates(["digest"]), "digest").drop(
            "digest"
        )

"""Parsing and storage of the catalog, the ordered list of repository URLs to fetch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    col,
    concat_ws,
    count_distinct,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
)

from starledger.functions import evaluate_once
from starledger.functions.csv_text import quote
from starledger.functions.text import strip
from starledger.operators.ordering import with_global_row_number
from starledger.sources.commits import BatchId, Commit, CommitLog
from starledger.sources.csv_files import csv_reader, read_ordered_csv, write_ordered_csv
from starledger.sources.inputs import SCHEMAS, create_literal_df

# Captures the authority and path of a URL. Spark's `parse_url` cannot parse URLs that contain spaces.
_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_no` and `url` from a CSV file or folder with a `url` header, allowing mixed line endings."""
    raw_df = csv_reader(spark, lineSep="\n", ignoreTrailingWhiteSpace=True).load(path)
    lines_df = raw_df.select(
        "url", "_metadata.file_path", monotonically_increasing_id().alias("arrival")
    )
    return with_global_row_number(lines_df, ["file_path", "arrival"], "line_no").select(
        "line_no", "url"
    )


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Trim the URLs in a manually maintained list and drop blank lines."""
    return lines_df.withColumn("url", strip("url")).filter(col("url") != "")


def parse_urls(lines_df: DataFrame, host: str) -> DataFrame:
    """Parse each non-blank line into `owner` and `repo`, or set `reject_reason` if it fails validation.

    A line is 'invalid' if it is not a repository URL on the host, and 'malformed' if it starts with one but
    has trailing content, such as a deep link or two concatenated URLs.
    """
    path_segments = col("_pieces.parts")
    owner = get(path_segments, 0)
    repo = get(path_segments, 1)
    is_on_host = col("_pieces.authority").isin(host, f"www.{host}")
    parsed_url = struct(
        regexp_extract("url", _URL_PATTERN, 1).alias("authority"),
        array_remove(split(regexp_extract("url", _URL_PATTERN, 2), "/"), "").alias(
            "parts"
        ),
    )
    reject_reason = when(~is_on_host | (F.size(path_segments) < 2), "invalid").when(
        (F.size(path_segments) > 2) | repo.contains(host), "malformed"
    )
    is_valid = col("reject_reason").isNull()
    return (
        clean_lines(lines_df)
        .select("*", evaluate_once(parsed_url).alias("_pieces"))
        .withColumn("reject_reason", reject_reason)
        .select(
            *lines_df.columns,
            when(is_valid, owner).alias("owner"),
            when(is_valid, repo).alias("repo"),
            "reject_reason",
        )
    )


def find_duplicate_entries(lines_df: DataFrame, host: str) -> DataFrame:
    """Return each `repository` listed more than once, with its `line_count`, `name_count` and `first_line_no`.

    Hosts ignore case and a '.git' suffix, but the history does not: each name variant is fetched and counted
    as a separate repository. Exact duplicates are harmless.
    """
    full_name = concat_ws("/", "owner", "repo")
    return (
        parse_urls(lines_df, host)
        .filter(isnull("reject_reason"))
        .groupBy(regexp_replace(lower(full_name), r"\.git\z", "").alias("repository"))
        .agg(
            F.count("*").alias("line_count"),
            count_distinct(full_name).alias("name_count"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(col("line_count") > 1)
    )


class Catalog:
    """A catalog stored as CSV files with a `url` header. Manually maintained lines precede appended lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def exists(self) -> bool:
        """Return whether the catalog has been created, even if it is empty."""
        return self.log.head().number > 0

    def size(self) -> int:
        """Return the number of lines."""
        return self.log.head().notes.get("lines", 0)

    def lines(self) -> DataFrame:
        """Read the catalog as `line_no` (consecutive, starting at 1) and `url`."""
        folders = [self.log.root / folder for folder in self.log.head().folders]
        if not folders:
            return create_literal_df(self.spark, [], SCHEMAS["catalog_urls"])
        return read_ordered_csv(self.spark, folders, "url string", numbered=True).toDF(
            "line_no", "url"
        )

    def hand_kept_size(self) -> int:
        """Return the number of lines that come from the manually maintained list."""
        return self.log.head().notes.get("hand_kept_lines", 0)

    def follow(self, manual_urls_df: DataFrame) -> None:
        """Sync the catalog with the manually maintained list, including duplicates and invalid URLs.

        Lines removed from the list are deleted from the catalog. Appended lines are retained unless the list
        now contains the same URL. Nothing is written if the list is unchanged.
        """
        cleaned_df = clean_lines(manual_urls_df).select("line_no", "url")
        head = self.log.head()
        count, digest = cleaned_df.agg(
            F.count("*"), bit_xor(xxhash64("line_no", "url"))
        ).first()
        fingerprint = {"hand_kept_lines": count, "hand_kept_digest": digest}
        if fingerprint.items() <= head.notes.items():
            return
        lines_df = cleaned_df.withColumn("is_appended", lit(False))
        if self.size() > self.hand_kept_size():
            appended = (
                self.lines()
                .filter(col("line_no") > self.hand_kept_size())
                .join(cleaned_df, "url", "left_anti")
            )
            lines_df = lines_df.unionByName(
                appended.withColumn("is_appended", lit(True))
            )
        folder, size = self._write(head, lines_df, ["is_appended", "line_no"], 0)
        self.log.commit(head, [folder], lines=size, **fingerprint)

    def append(
        self, urls_df: DataFrame, order: Sequence[str], batch: BatchId | None = None
    ) -> None:
        """Append lines atomically. A replayed micro-batch is skipped."""
        head = self.log.head()
        if not head.holds(batch):
            folder, size = self._write(head, urls_df, order, head.notes.get("lines", 0))
            self.log.commit(head, [*head.folders, folder], batch, lines=size)

    def _write(
        self, head: Commit, df: DataFrame, order: Sequence[str], offset: int
    ) -> tuple[str, int]:
        folder = f"lines={head.next_label()}"
        rows_written = write_ordered_csv(
            df,
            self.log.root / folder,
            header="url",
            record=quote(col("url")),
            order=order,
            records_before=offset,
        )
        return folder, offset + rows_written

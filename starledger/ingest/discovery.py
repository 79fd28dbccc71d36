"""Repository discovery: searching for repositories and extracting URLs from logged result pages."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    explode,
    floor,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_add,
    when,
)

from starledger.functions import is_true
from starledger.ingest.catalog import Catalog
from starledger.operators.json_objects import with_json_object
from starledger.operators.ranking import top_n
from starledger.sources.scratch import checkpoint_df

log = logging.getLogger(__name__)

PAGE_SIZE = 10
RESULT_POSITION_COLUMNS = ("search_id", "page_no", "item_no")

# Adding a page block to the join key spreads a long search across tasks and avoids skew.
_PAGES_PER_BLOCK = 1_000


def search_repositories(
    candidates_df: DataFrame,
    as_of: date,
    *,
    phrase: str | None = None,
    topic: str | None = None,
    min_stars: int | None = None,
    days_back: int = 365,
    count: int = PAGE_SIZE,
) -> DataFrame:
    """Return the most recently updated matches, ranked by `result_no`, excluding forks and archived repositories.

    `phrase` is matched case-insensitively against the full README.
    """
    since = datetime.combine(as_of - timedelta(days=days_back), time(), UTC)
    matches_df = candidates_df.filter(
        ~col("archived") & ~col("fork") & (col("pushed_at") >= since)
    )
    if min_stars is not None:
        matches_df = matches_df.filter(col("stargazers_count") >= min_stars)
    if topic is not None:
        matches_df = matches_df.filter(array_contains("topics", topic))
    if phrase is not None:
        matches_df = matches_df.filter(lower("readme").contains(phrase.lower()))
    df = matches_df.select(
        "id", "html_url", "stargazers_count", "pushed_at", "updated_at"
    )
    return top_n(df, [desc_nulls_last("updated_at"), "id"], count, "result_no").select(
        "result_no", *df.columns
    )


def parse_pages(raw_pages_df: DataFrame) -> DataFrame:
    """Parse logged pages into `is_failed` and `urls`, an array with one entry per item (null if it has no URL)."""
    df = with_json_object(
        raw_pages_df, "body", "struct<items array<struct<html_url string>>>", "page"
    )
    # A single non-object item nulls the whole typed array, so fall back to parsing those pages item by item.
    df = with_json_object(
        df,
        when(isnull("page.items"), col("body")),
        "struct<items array<string>>",
        "odd",
    )
    urls = coalesce(
        "page.items.html_url",
        transform("odd.items", lambda item: get_json_object(item, "$.html_url")),
    )
    is_successful = is_true(col("status_code") < 400) & (
        isnotnull("page") | isnotnull("odd")
    )
    return df.select(
        "search_id",
        "page_no",
        "status_code",
        (~is_successful).alias("is_failed"),
        coalesce(when(is_successful, urls), array()).alias("urls"),
    ).distinct()


def extract_result_urls(pages_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per URL up to each search's last page: `search_id`, `page_no`, `item_no`, `url`.

    Pagination stops at the first page that is partial, empty, failed or missing. That page is either page 1
    or follows a full page, so it can be found by aggregation instead of a sequential scan.
    `pages_df` is read twice and should be materialized.
    """
    page_no = col("page_no")
    valid_pages_df = pages_df.filter(page_no >= 1)
    full_page_no = when(size("urls") >= page_size, page_no)
    candidate_pages = array(full_page_no, try_add(full_page_no, lit(1)), lit(1))
    last_pages_df = (
        valid_pages_df.select(
            "search_id", posexplode(candidate_pages).alias("index", "page_no")
        )
        .groupBy("search_id", "page_no")
        .agg(bool_or(col("index") == 0).alias("is_full"))
        .filter(~col("is_full"))
        .groupBy("search_id")
        .agg(F.min(page_no).alias("last_page"))
        .withColumn(
            "block",
            explode(sequence(lit(0), floor(col("last_page") / _PAGES_PER_BLOCK))),
        )
    )
    return (
        valid_pages_df.withColumn("block", floor(page_no / _PAGES_PER_BLOCK))
        .join(last_pages_df, ["search_id", "block"])
        .filter(page_no <= col("last_page"))
        .select("search_id", "page_no", posexplode("urls").alias("index", "url"))
        .filter(col("url") != "")
        .select("search_id", "page_no", (col("index") + 1).alias("item_no"), "url")
    )


def get_first_occurrences(df: DataFrame) -> DataFrame:
    """Deduplicate results by URL, keeping the search, page and item number of the first occurrence."""
    return (
        df.groupBy("url")
        .agg(F.min(struct(*RESULT_POSITION_COLUMNS)).alias("first"))
        .select("first.*", "url")
    )


def flag_first_occurrences(results_df: DataFrame) -> DataFrame:
    """Add `is_first`. The join key is the unique result position, so frequent URLs do not cause skew."""
    first_df = get_first_occurrences(results_df).select(
        *RESULT_POSITION_COLUMNS, lit(True).alias("is_first")
    )
    return results_df.join(first_df, list(RESULT_POSITION_COLUMNS), "left").fillna(
        {"is_first": False}
    )


def flag_new_urls(discovered_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add `is_new` to deduplicated URLs, true where the catalog has no exact match."""
    existing_df = catalog_df.select("url", lit(False).alias("is_new")).distinct()
    return discovered_df.join(existing_df, "url", "left").fillna({"is_new": True})


def compute_discovery_counters(flagged_df: DataFrame) -> DataFrame:
    """Return one row of URL counts: `found` (total), `added` (new) and `existed` (already in the catalog)."""
    is_new = col("is_new")
    return flagged_df.agg(
        F.count("*").alias("found"),
        count_if(is_new).alias("added"),
        count_if(~is_new).alias("existed"),
    )


def extend_catalog(catalog: Catalog, results_df: DataFrame) -> dict[str, int]:
    """Append new URLs to the catalog in order of first occurrence and return the discovery counters."""
    flagged_df = checkpoint_df(
        flag_new_urls(get_first_occurrences(results_df), catalog.lines())
    )
    counters = compute_discovery_counters(flagged_df).first().asDict()
    if counters["added"] or not catalog.exists():
        catalog.append(flagged_df.filter("is_new"), RESULT_POSITION_COLUMNS)
    return counters


@dataclass(frozen=True)
class DiscoveryRun:
    """Result of a discovery run. A failed page stops pagination for its search but does not abort the run."""

    counters: dict[str, int]
    failed_pages: DataFrame


def discover(
    raw_pages_df: DataFrame, catalog: Catalog, page_size: int = PAGE_SIZE
) -> DiscoveryRun:
    """Append new URLs from logged search pages to the catalog. Reruns are idempotent."""
    pages_df = checkpoint_df(parse_pages(raw_pages_df))
    counters = extend_catalog(catalog, extract_result_urls(pages_df, page_size))
    failed_pages_df = pages_df.filter("is_failed").select(
        "search_id", "page_no", "status_code"
    )
    counters["failed_pages"] = failed_pages_df.count()
    log.info("discovery: %s", counters)
    return DiscoveryRun(counters, failed_pages_df)

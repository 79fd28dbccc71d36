"""Month-over-month trend analytics.

`monthly_df` holds each repository's latest snapshot per month. A window partitioned by repository therefore has at
most one row per calendar month, regardless of polling frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    array_intersect,
    broadcast,
    col,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from starledger.functions import is_true, total
from starledger.functions.metrics import (
    ACTIVE_DAYS,
    freshness_bucket,
    language_or_unknown,
    owner_group,
    popularity_order,
    popularity_score,
)
from starledger.functions.times import age_days, month_index, utc_date
from starledger.models.staging import MONTH_COLUMN
from starledger.operators.ordering import with_global_row_number
from starledger.operators.ranking import top_n_per_group

_KEY_COLUMNS = ("snapshot_month", "repo_full_name")


def compute_repo_growth(monthly_df: DataFrame) -> DataFrame:
    """Compute each repository's star, fork and issue deltas since its previous observed month, even across gaps."""
    lagged_df = _with_previous_observation(
        _rename_key_columns(monthly_df),
        "stargazers_count",
        "forks_count",
        "open_issues_count",
    )
    return lagged_df.select(
        *_KEY_COLUMNS,
        "stargazers_count",
        col("earlier.snapshot_month").alias("previous_month"),
        "months_between",
        _delta_from_previous("stargazers_count").alias("star_change"),
        _delta_from_previous("forks_count").alias("fork_change"),
        _delta_from_previous("open_issues_count").alias("issue_change"),
        try_divide(
            _delta_from_previous("stargazers_count"), "earlier.stargazers_count"
        ).alias("star_growth"),
    )


def get_trending_repos(monthly_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` repositories by stars gained in each month."""
    star_gains_df = (
        _with_previous_month(_rename_key_columns(monthly_df), "stargazers_count")
        .select(
            *_KEY_COLUMNS,
            language_or_unknown().alias("primary_language"),
            "stargazers_count",
            _delta_from_previous("stargazers_count").alias("star_gain"),
        )
        .filter(col("star_gain") > 0)
    )
    order_by = [desc("star_gain"), desc("stargazers_count"), "repo_full_name"]
    top_repos_df = top_n_per_group(
        star_gains_df, ["snapshot_month"], order_by, count, "trend_rank"
    )
    return top_repos_df.select(
        "snapshot_month", "trend_rank", *star_gains_df.columns[1:]
    )


def compute_rank_movement(monthly_df: DataFrame) -> DataFrame:
    """Rank repositories by popularity within each month and compute the rank improvement over the previous month."""
    scored_df = _rename_key_columns(monthly_df).select(
        *_KEY_COLUMNS,
        "stargazers_count",
        popularity_score().alias("repo_popularity_score"),
    )
    numbered_df = with_global_row_number(
        scored_df, ["snapshot_month", *popularity_order("repo_full_name")], "position"
    )
    # One row per calendar month, so this is small enough to broadcast.
    month_offsets_df = numbered_df.groupBy("snapshot_month").agg(
        F.min("position").alias("start")
    )
    ranked_df = numbered_df.join(
        broadcast(month_offsets_df), "snapshot_month"
    ).withColumn("popularity_rank", col("position") - col("start") + 1)
    previous_rank = when(col("months_between") == 1, col("earlier.popularity_rank"))
    return _with_previous_observation(ranked_df, "popularity_rank").select(
        *_KEY_COLUMNS,
        "repo_popularity_score",
        "popularity_rank",
        previous_rank.alias("previous_rank"),
        (previous_rank - col("popularity_rank")).alias("rank_change"),
    )


def compute_language_shares(monthly_df: DataFrame) -> DataFrame:
    """Compute each language's monthly share of repositories and stars, along with the previous month's star share."""
    month_window = Window.partitionBy("snapshot_month")
    shares_df = (
        _rename_key_columns(monthly_df)
        .groupBy("snapshot_month", language_or_unknown().alias("language"))
        .agg(
            F.count("*").alias("repo_count"),
            F.sum("stargazers_count").alias("total_stars"),
        )
        .withColumns(
            {
                "repo_share": col("repo_count")
                / F.sum("repo_count").over(month_window),
                "star_share": try_divide(
                    "total_stars", F.sum("total_stars").over(month_window)
                ),
            }
        )
    )
    previous_share = when(col("months_between") == 1, col("earlier.star_share"))
    return _with_previous_observation(shares_df, "star_share", of="language").select(
        *shares_df.columns, previous_share.alias("previous_star_share")
    )


def compute_topic_momentum(monthly_df: DataFrame) -> DataFrame:
    """Count repositories that adopted, dropped or kept each topic per month, and sum star changes where it was kept."""
    current_topics = col("topics")
    previous_topics = col("earlier.topics")
    topic_changes = {
        "adopted": array_except(current_topics, previous_topics),
        "dropped": array_except(previous_topics, current_topics),
        "kept": array_intersect(current_topics, previous_topics),
    }
    change_type = col("move")
    return (
        _with_previous_month(
            _rename_key_columns(monthly_df), "topics", "stargazers_count"
        )
        .select(
            "snapshot_month",
            _delta_from_previous("stargazers_count").alias("gain"),
            explode(
                map_from_arrays(
                    lit(list(topic_changes)), array(*topic_changes.values())
                )
            ).alias("move", "moved"),
        )
        .withColumn("topic", explode("moved"))
        .groupBy("snapshot_month", "topic")
        .agg(
            *(
                count_if(change_type == name).alias(f"{name}_count")
                for name in topic_changes
            ),
            total(when(change_type == "kept", col("gain"))).alias("star_change"),
        )
    )


def compute_freshness_transitions(monthly_df: DataFrame) -> DataFrame:
    """Count month-over-month transitions between freshness buckets, evaluating each snapshot as of its fetch date."""
    bucketed_df = _rename_key_columns(monthly_df).withColumn(
        "bucket", freshness_bucket(age_days("pushed_at", utc_date("meta_fetched_at")))
    )
    from_bucket_window = Window.partitionBy("snapshot_month", "from_bucket")
    return (
        _with_previous_month(bucketed_df, "bucket")
        .groupBy(
            "snapshot_month",
            col("earlier.bucket").alias("from_bucket"),
            col("bucket").alias("to_bucket"),
        )
        .agg(F.count("*").alias("repo_count"))
        .withColumn(
            "share", col("repo_count") / F.sum("repo_count").over(from_bucket_window)
        )
    )


def detect_star_anomalies(
    monthly_df: DataFrame, factor: int = 2, min_stars: int = 10
) -> DataFrame:
    """Find months whose star count is a 'dip' or a 'spike' relative to both adjacent observations.

    An incomplete payload is parsed as 0 stars, and the rebound would rank first in the next month's trending list.
    """
    repo_window = Window.partitionBy("repo_full_name").orderBy("snapshot_month")
    stars = col("stargazers_count")
    previous_stars = col("stars_before")
    next_stars = col("stars_after")

    def exceeds_thresholds(high: Column, low: Column) -> Column:
        return (high / factor > low) & (high - low >= min_stars)

    anomaly_type = when(
        exceeds_thresholds(least(previous_stars, next_stars), stars), "dip"
    ).when(exceeds_thresholds(stars, greatest(previous_stars, next_stars)), "spike")
    return (
        _rename_key_columns(monthly_df)
        .select(*_KEY_COLUMNS, stars)
        .withColumns(
            {
                "stars_before": lag(stars).over(repo_window),
                "stars_after": lead(stars).over(repo_window),
            }
        )
        .withColumn("glitch", anomaly_type)
        .dropna()
    )


def compute_cohort_retention(monthly_df: DataFrame) -> DataFrame:
    """Group repositories into cohorts by first fetch month and compute fetched and active retention per month."""
    first_month = F.min("snapshot_month").over(Window.partitionBy("repo_full_name"))
    months_since = month_index("snapshot_month") - month_index("cohort_month")
    is_active = age_days("pushed_at", utc_date("meta_fetched_at")) <= ACTIVE_DAYS
    cohort_size = F.max("repo_count").over(Window.partitionBy("cohort_month"))
    return (
        _rename_key_columns(monthly_df)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("repo_count"),
            count_if(is_active).alias("active_repo_count"),
        )
        .withColumn("fetched_share", col("repo_count") / cohort_size)
        .withColumn("active_share", col("active_repo_count") / cohort_size)
    )


def backfill_kpis(monthly_df: DataFrame) -> DataFrame:
    """Compute month-end KPIs, carrying forward the latest snapshot of repositories not fetched in a month.

    Forward-filling each snapshot into every later month would multiply the data by the length of the history.
    Instead, each snapshot emits a positive delta in its own month and a negative delta in the month it is superseded.
    The KPIs are running sums of those deltas, and an owner is counted while its running repository count is non-zero.
    """
    month = col("snapshot_month")
    superseded_month = col("replaced_in")
    inactive_month = col("lapses_in")
    is_active = is_true(inactive_month > month)
    snapshot_measures = {
        "repo_count": lit(1),
        "total_stars": col("stargazers_count"),
        "total_forks": col("forks_count"),
        "archived_repo_count": col("archived").cast("int"),
    }
    measures = [*snapshot_measures, "active_repo_count", "fetched"]

    def build_delta(effective_month: Column, **amounts: Column) -> Column:
        delta_columns = (
            amounts.get(name, lit(0)).cast("bigint").alias(name) for name in measures
        )
        return struct(effective_month.alias("snapshot_month"), *delta_columns)

    deltas = array(
        build_delta(
            month, **snapshot_measures, active_repo_count=is_active, fetched=lit(1)
        ),
        build_delta(
            superseded_month,
            **{name: -value for name, value in snapshot_measures.items()},
        ),
        build_delta(
            when(is_active, least(superseded_month, inactive_month)),
            active_repo_count=lit(-1),
        ),
    )
    running_repo_count = F.sum("repo_count").over(
        Window.partitionBy("owner_group").orderBy(month)
    )
    monthly_deltas_df = (
        _rename_key_columns(monthly_df)
        .withColumn(
            "replaced_in",
            lead(month).over(Window.partitionBy("repo_full_name").orderBy(month)),
        )
        .withColumn(
            "lapses_in",
            trunc(date_add(utc_date("pushed_at"), ACTIVE_DAYS + 1), "month"),
        )
        .select(owner_group().alias("owner_group"), inline(deltas))
        .dropna(subset="snapshot_month")
        .groupBy("owner_group", month)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(
            "owner_count",
            (running_repo_count > 0).cast("int")
            - (running_repo_count > col("repo_count")).cast("int"),
        )
        .groupBy(month)
        .agg(*(F.sum(name).alias(name) for name in [*measures, "owner_count"]))
    )
    return _compute_monthly_running_totals(monthly_deltas_df).select(
        month,
        "repo_count",
        (col("repo_count") - col("fetched")).alias("carried_repo_count"),
        "owner_count",
        "total_stars",
        "total_forks",
        "archived_repo_count",
        "active_repo_count",
    )


def _compute_monthly_running_totals(deltas_df: DataFrame) -> DataFrame:
    """Compute running totals from one delta row per month, forward-filling gaps up to the last month with a fetch."""
    month = col("snapshot_month")
    fetched_count = col("fetched")
    running_window = Window.orderBy(month)
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fill_end_month = least(
        add_months(lead(month).over(running_window), -1),
        F.max(when(fetched_count > 0, month)).over(unbounded_window),
    )
    running_sums = {
        name: F.sum(name).over(running_window)
        for name in deltas_df.columns
        if name not in ("snapshot_month", "fetched")
    }
    return (
        deltas_df.withColumns(
            running_sums
            | {"_further": month_index(fill_end_month) - month_index(month)}
        )
        .filter(col("_further") >= 0)
        .withColumn("_ahead", explode(sequence(lit(0), "_further")))
        .withColumns(
            {
                "snapshot_month": add_months(month, "_ahead"),
                "fetched": when(col("_ahead") == 0, fetched_count).otherwise(0),
            }
        )
    )


def _rename_key_columns(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.withColumnsRenamed(
        {MONTH_COLUMN: "snapshot_month", "meta_full_name": "repo_full_name"}
    )


def _with_previous_observation(
    df: DataFrame, *columns: str, of: str = "repo_full_name"
) -> DataFrame:
    """Add `earlier`, a struct of `columns` from the previous observed month, and the gap as `months_between`.

    `of` is the window's partition key.
    """
    previous_row = lag(struct("snapshot_month", *columns)).over(
        Window.partitionBy(of).orderBy("snapshot_month")
    )
    months_between = month_index("snapshot_month") - month_index(
        "earlier.snapshot_month"
    )
    return df.withColumn("earlier", previous_row).withColumn(
        "months_between", months_between
    )


def _with_previous_month(df: DataFrame, *columns: str) -> DataFrame:
    """Add the previous observation, keeping only rows where it falls in the preceding calendar month."""
    return _with_previous_observation(df, *columns).filter(col("months_between") == 1)


def _delta_from_previous(column: str) -> Column:
    return col(column) - col("earlier")[column]

-- uses: monthly_rows
WITH ranked AS (
    SELECT
        snapshot_month, repo_full_name, repo_popularity_score,
        row_number() OVER (
            PARTITION BY snapshot_month ORDER BY repo_popularity_score DESC, stargazers_count DESC, repo_full_name)
            AS popularity_rank
    FROM monthly_rows
)
SELECT later.*, earlier.popularity_rank AS previous_rank, previous_rank - later.popularity_rank AS rank_change
FROM ranked AS later
LEFT JOIN ranked AS earlier
    ON earlier.repo_full_name = later.repo_full_name
    AND earlier.snapshot_month + INTERVAL 1 MONTH = later.snapshot_month

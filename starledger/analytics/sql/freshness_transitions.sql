-- uses: monthly_rows
WITH classed AS (
    SELECT
        snapshot_month, repo_full_name, meta_fetched_at::DATE - pushed_at::DATE AS idle,
        CASE
            WHEN idle <= 30 THEN 'active' WHEN idle <= 90 THEN 'warm' WHEN idle <= 180 THEN 'stale'
            WHEN idle > 180 THEN 'cold' ELSE 'unknown'
        END AS bucket
    FROM monthly_rows
)
SELECT
    later.snapshot_month, earlier.bucket AS from_bucket, later.bucket AS to_bucket, count(*) AS repo_count,
    repo_count / sum(repo_count) OVER (PARTITION BY later.snapshot_month, earlier.bucket) AS share
FROM classed AS later
JOIN classed AS earlier
    ON earlier.repo_full_name = later.repo_full_name
    AND earlier.snapshot_month + INTERVAL 1 MONTH = later.snapshot_month
GROUP BY 1, 2, 3

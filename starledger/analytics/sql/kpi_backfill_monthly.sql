-- uses: measured_snapshots
WITH months AS (
    SELECT unnest(generate_series(min(meta_snapshot_month), max(meta_snapshot_month), INTERVAL 1 MONTH))::DATE
        AS snapshot_month
    FROM measured_snapshots
), states AS (
    SELECT * FROM months JOIN measured_snapshots ON meta_snapshot_month <= snapshot_month
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_month, meta_full_name ORDER BY meta_fetched_at DESC, snapshot_id DESC) = 1
)
SELECT
    snapshot_month,
    count(*) AS repo_count,
    count(*) FILTER (meta_snapshot_month < snapshot_month) AS carried_repo_count,
    count(DISTINCT owner_group) AS owner_count,
    sum(stargazers_count)::BIGINT AS total_stars,
    sum(forks_count)::BIGINT AS total_forks,
    count(*) FILTER (archived) AS archived_repo_count,
    count(*) FILTER (last_day(snapshot_month) - pushed_at::DATE <= 30) AS active_repo_count
FROM states
GROUP BY snapshot_month

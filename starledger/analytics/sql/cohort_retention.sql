-- uses: monthly_rows
WITH members AS (
    SELECT repo_full_name, min(snapshot_month) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS members
    FROM monthly_rows
    GROUP BY repo_full_name
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, snapshot_month)::INT AS months_since,
    count(*) AS repo_count,
    count(*) FILTER (meta_fetched_at::DATE - pushed_at::DATE <= 30) AS active_repo_count,
    repo_count / any_value(members.members) AS fetched_share,
    active_repo_count / any_value(members.members) AS active_share
FROM monthly_rows JOIN members USING (repo_full_name)
GROUP BY cohort_month, months_since

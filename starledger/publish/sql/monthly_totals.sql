-- uses: monthly_rows
SELECT
    snapshot_month,
    sum(stargazers_count)::BIGINT AS total_stars,
    sum(forks_count)::BIGINT AS total_forks,
    sum(watchers_count)::BIGINT AS total_watchers,
    sum(open_issues_count)::BIGINT AS total_open_issues
FROM monthly_rows
GROUP BY snapshot_month

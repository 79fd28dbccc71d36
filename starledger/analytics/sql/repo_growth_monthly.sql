-- uses: monthly_rows
SELECT
    snapshot_month, repo_full_name, stargazers_count,
    lag(snapshot_month) OVER series AS previous_month,
    date_diff('month', previous_month, snapshot_month)::INT AS months_between,
    stargazers_count - lag(stargazers_count) OVER series AS star_change,
    forks_count - lag(forks_count) OVER series AS fork_change,
    open_issues_count - lag(open_issues_count) OVER series AS issue_change,
    star_change / nullif(lag(stargazers_count) OVER series, 0) AS star_growth
FROM monthly_rows
WINDOW series AS (PARTITION BY repo_full_name ORDER BY snapshot_month)

-- uses: current_rows
SELECT
    snapshot_date: max(meta_fetched_at)::DATE,
    language: primary_language,
    repo_count: count(*),
    total_stars: sum(stargazers_count)::BIGINT,
    avg_stars: avg(stargazers_count),
    median_stars: list(stargazers_count ORDER BY stargazers_count)[count(*) // 2 + 1]::DOUBLE,
    total_forks: sum(forks_count)::BIGINT,
    avg_forks: avg(forks_count),
    total_watchers: sum(watchers_count)::BIGINT,
    total_open_issues: sum(open_issues_count)::BIGINT,
    archived_repo_count: count(*) FILTER (archived),
    stale_repo_count: count(*) FILTER (days_since_push > 90),
    snapshot_at: max(meta_fetched_at)
FROM current_rows
GROUP BY primary_language

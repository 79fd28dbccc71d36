-- uses: current_rows
SELECT
    snapshot_date: max(meta_fetched_at)::DATE,
    owner_group,
    repo_count: count(*),
    total_stars: sum(stargazers_count)::BIGINT,
    avg_stars: avg(stargazers_count),
    total_forks: sum(forks_count)::BIGINT,
    total_watchers: sum(watchers_count)::BIGINT,
    total_open_issues: sum(open_issues_count)::BIGINT,
    archived_repo_count: count(*) FILTER (archived),
    active_repo_count: count(*) FILTER (days_since_push <= 30),
    language_count: count(DISTINCT primary_language),
    snapshot_at: max(meta_fetched_at)
FROM current_rows
GROUP BY owner_group

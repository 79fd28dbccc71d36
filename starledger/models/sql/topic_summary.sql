-- uses: current_rows
SELECT
    snapshot_date: max(meta_fetched_at)::DATE,
    topic,
    repo_count: count(*),
    repo_uniq_count: count(DISTINCT meta_full_name),
    total_stars: sum(stargazers_count)::BIGINT,
    avg_stars: avg(stargazers_count),
    median_stars: list(stargazers_count ORDER BY stargazers_count)[count(*) // 2 + 1]::DOUBLE,
    total_forks: sum(forks_count)::BIGINT,
    total_watchers: sum(watchers_count)::BIGINT,
    archived_repo_count: count(*) FILTER (archived),
    snapshot_at: max(meta_fetched_at)
FROM (SELECT *, unnest(listed_topics) AS topic FROM current_rows)
GROUP BY topic

-- uses: current_rows
SELECT
    snapshot_date: max(meta_fetched_at)::DATE,
    generated_at: max(meta_fetched_at),
    repo_count: count(*),
    owner_count: count(DISTINCT owner_group),
    language_count: count(DISTINCT primary_language),
    topic_count: coalesce(len(list_distinct(flatten(list(listed_topics)))), 0),
    total_stars: coalesce(sum(stargazers_count), 0)::BIGINT,
    total_forks: coalesce(sum(forks_count), 0)::BIGINT,
    active_repo_count: count(*) FILTER (days_since_push <= 30),
    archived_repo_count: count(*) FILTER (archived)
FROM current_rows

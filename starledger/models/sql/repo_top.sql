-- uses: ranked_rows
SELECT
    meta_fetched_at::DATE AS snapshot_date, meta_fetched_at AS generated_at, popularity_rank,
    meta_full_name AS repo_full_name, meta_owner AS owner_login, meta_repo AS repo_name, html_url AS repo_url,
    description, primary_language, stargazers_count, forks_count, watchers_count, days_since_push,
    repo_popularity_score, archived AS is_archived, fork AS is_fork
FROM ranked_rows

-- uses: current_rows
SELECT
    meta_full_name, snapshot_id, meta_fetched_at, language, stargazers_count, forks_count, watchers_count,
    open_issues_count, archived, pushed_at
FROM current_rows

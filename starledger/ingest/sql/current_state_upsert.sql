-- uses: staged_files, current_state
SELECT
    meta_full_name, meta_fetched_at, id, language, topics, stargazers_count, forks_count, watchers_count,
    archived, pushed_at,
    CASE
        WHEN file_id IS NULL THEN 'kept'
        WHEN meta_full_name IN (SELECT meta_full_name FROM current_state) THEN 'updated'
        ELSE 'inserted'
    END AS change_kind
FROM (SELECT * FROM current_state UNION ALL BY NAME SELECT * FROM staged_files)
QUALIFY row_number() OVER (PARTITION BY meta_full_name ORDER BY meta_fetched_at DESC, file_id DESC NULLS LAST) = 1

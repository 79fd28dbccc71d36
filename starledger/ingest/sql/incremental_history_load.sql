-- uses: high_water_filter
SELECT
    meta_snapshot_month, meta_owner, meta_repo, meta_full_name, meta_fetched_at, id, language, topics,
    stargazers_count, forks_count, pushed_at, file_id IS NOT NULL AS was_appended
FROM (
    SELECT * FROM usable_snapshots
    UNION ALL BY NAME
    SELECT * FROM staged_files SEMI JOIN high_water_filter USING (file_id))
QUALIFY row_number() OVER (
    PARTITION BY meta_snapshot_month, meta_owner, meta_repo
    ORDER BY meta_fetched_at DESC, coalesce(snapshot_id, file_id) DESC) = 1

SELECT column_name, bad_value, count(*) AS row_count, count(DISTINCT name) AS repo_count
FROM (
    SELECT 'meta_entity', meta_entity, meta_full_name FROM repo_snapshots WHERE meta_entity <> 'repository'
    UNION ALL
    SELECT 'visibility', visibility, meta_full_name FROM repo_snapshots
    WHERE visibility NOT IN ('public', 'private', 'internal')
) AS findings (column_name, bad_value, name)
GROUP BY ALL

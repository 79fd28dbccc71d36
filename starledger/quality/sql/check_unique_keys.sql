SELECT key_name, key_text, count(*) AS row_count
FROM (
    SELECT 'snapshot', snapshot_id::VARCHAR FROM repo_snapshots
    UNION ALL
    SELECT 'fetch', meta_full_name || strftime(meta_fetched_at, '@%Y-%m-%dT%H:%M:%S.%fZ') FROM repo_snapshots
    UNION ALL
    SELECT 'month', meta_full_name || strftime(meta_fetched_at, '@%Y-%m') FROM repo_snapshots
) AS keys (key_name, key_text)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

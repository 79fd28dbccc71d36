SELECT date_trunc('month', meta_fetched_at)::DATE AS meta_snapshot_month, *
FROM repo_snapshots
WHERE meta_entity = 'repository' AND meta_fetched_at IS NOT NULL

-- uses: staged_files, usable_snapshots
SELECT file_id, meta_snapshot_month, meta_owner, meta_repo, meta_fetched_at
FROM staged_files
WHERE meta_fetched_at > (SELECT coalesce(max(meta_fetched_at), to_timestamp(0)) FROM usable_snapshots)

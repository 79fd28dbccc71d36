-- uses: measured_snapshots
SELECT DISTINCT ON (meta_full_name) *
FROM measured_snapshots
ORDER BY meta_full_name, meta_fetched_at DESC, snapshot_id DESC

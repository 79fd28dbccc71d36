-- uses: measured_snapshots
SELECT *, meta_snapshot_month AS snapshot_month, meta_full_name AS repo_full_name
FROM measured_snapshots
QUALIFY row_number() OVER (
    PARTITION BY meta_full_name, meta_snapshot_month ORDER BY meta_fetched_at DESC, snapshot_id DESC) = 1

-- uses: usable_snapshots
SELECT
    snapshot_id, meta_full_name, meta_fetched_at, landed_at,
    coalesce(
        max(meta_fetched_at) OVER (
            ORDER BY landed_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
        to_timestamp(0)) AS cursor_at,
    row_number() OVER (
        PARTITION BY meta_full_name, meta_snapshot_month ORDER BY meta_fetched_at DESC, snapshot_id DESC) = 1
        AS changes_history
FROM (SELECT DISTINCT * FROM usable_snapshots)
QUALIFY meta_fetched_at <= cursor_at

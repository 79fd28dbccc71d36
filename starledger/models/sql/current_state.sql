-- uses: usable_snapshots
SELECT * EXCLUDE (snapshot_id, landed_at)
FROM usable_snapshots
QUALIFY row_number() OVER (PARTITION BY meta_full_name ORDER BY meta_fetched_at DESC, snapshot_id DESC) = 1

-- uses: usable_snapshots
SELECT meta_snapshot_month, count(*) AS rows_before, count(DISTINCT (meta_owner, meta_repo)) AS rows_after
FROM usable_snapshots
GROUP BY meta_snapshot_month

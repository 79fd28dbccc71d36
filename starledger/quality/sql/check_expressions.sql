SELECT snapshot_id, 'fetch_not_future' AS rule_name, meta_full_name
FROM repo_snapshots WHERE meta_fetched_at::DATE > '2026-05-05'
UNION
SELECT snapshot_id, 'push_not_future', meta_full_name
FROM repo_snapshots WHERE pushed_at::DATE > '2026-05-05'
UNION
SELECT snapshot_id, 'run_month_matches', meta_full_name
FROM repo_snapshots WHERE meta_run_date <> strftime(meta_fetched_at, '%Y-%m-01')

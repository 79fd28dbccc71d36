-- uses: repo_trend_monthly
SELECT * EXCLUDE (owner_login, repo_name) FROM repo_trend_monthly
ORDER BY snapshot_month DESC, repo_full_name
LIMIT 100

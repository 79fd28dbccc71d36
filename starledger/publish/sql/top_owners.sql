-- uses: owner_summary
SELECT * EXCLUDE (snapshot_date, snapshot_at, total_open_issues) FROM owner_summary
ORDER BY total_stars DESC, repo_count DESC, owner_group
LIMIT 30

-- uses: repo_top
SELECT * EXCLUDE (snapshot_date, generated_at, repo_name, description, days_since_push)
FROM repo_top
WHERE popularity_rank <= 50

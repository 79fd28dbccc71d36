-- uses: topic_summary
SELECT * EXCLUDE (snapshot_date, snapshot_at, archived_repo_count) FROM topic_summary
ORDER BY total_stars DESC, repo_uniq_count DESC, topic
LIMIT 30

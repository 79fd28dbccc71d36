-- uses: topic_summary
SELECT * EXCLUDE (snapshot_at) FROM topic_summary

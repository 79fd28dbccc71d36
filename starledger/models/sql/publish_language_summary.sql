-- uses: language_summary
SELECT * EXCLUDE (snapshot_at) FROM language_summary

-- uses: owner_summary
SELECT * EXCLUDE (snapshot_at) FROM owner_summary

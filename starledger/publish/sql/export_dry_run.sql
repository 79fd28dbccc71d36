-- uses: publish_owner_summary
SELECT
    row_number() OVER (ORDER BY snapshot_date DESC, total_stars DESC, repo_count DESC, owner_group) AS record_no,
    *, false AS promoted
FROM publish_owner_summary

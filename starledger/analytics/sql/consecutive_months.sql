-- uses: monthly_rows
SELECT later.*, earlier
FROM monthly_rows AS later
JOIN monthly_rows AS earlier
    ON earlier.repo_full_name = later.repo_full_name
    AND earlier.snapshot_month + INTERVAL 1 MONTH = later.snapshot_month

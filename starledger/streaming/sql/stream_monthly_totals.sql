-- uses: monthly_totals
SELECT *
FROM monthly_totals
JOIN (SELECT snapshot_month, count(*) AS repo_count FROM monthly_rows GROUP BY ALL) USING (snapshot_month)

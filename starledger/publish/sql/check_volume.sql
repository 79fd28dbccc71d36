-- uses: manifest_entries
WITH caps (path, max_rows, max_kib) AS (
    VALUES
        ('site_kpis.csv', 10, 100), ('repo_top.csv', 5000, 5120), ('repo_trend_monthly.csv', 100000, 15360),
        ('owner_summary.csv', 10000, 2048), ('language_summary.csv', 1000, 1024),
        ('topic_summary.csv', 20000, 3072), ('build_meta.json', NULL, 100), ('manifest.json', NULL, 500)
), capped AS (
    SELECT * FROM manifest_entries JOIN caps USING (path)
)
SELECT build_no, path, 'rows' AS problem, row_count AS actual, max_rows::BIGINT AS cap
FROM capped WHERE row_count > max_rows
UNION ALL SELECT build_no, path, 'bytes', size_bytes, max_kib * 1024 FROM capped WHERE size_bytes > max_kib * 1024
UNION ALL SELECT build_no, path, 'empty', 0, NULL FROM capped WHERE row_count = 0 AND max_rows IS NOT NULL
UNION ALL
SELECT build_no, '', 'total', sum(size_bytes)::BIGINT, 25600 * 1024
FROM manifest_entries GROUP BY build_no HAVING sum(size_bytes) > 25600 * 1024

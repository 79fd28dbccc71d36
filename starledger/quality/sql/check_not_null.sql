WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM repo_snapshots) UNPIVOT INCLUDE NULLS (text FOR cell IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(cell) AS row_count,
    count(cell) - count(text) AS null_count,
    count(*) FILTER (text = if(column_name = 'topics', '[]', '')) AS empty_count,
    null_count = 0 AS passed
FROM (DESCRIBE repo_snapshots) LEFT JOIN cells ON cell = column_name
GROUP BY column_name

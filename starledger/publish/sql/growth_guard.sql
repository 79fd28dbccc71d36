-- uses: manifest_entries
SELECT * EXCLUDE (allowance)
FROM (
    SELECT
        newer.build_no, newer.output_root, newer.previous_build_no, newer.path,
        unnest(['bytes', 'rows']) AS measure,
        unnest([older.size_bytes, older.row_count]) AS old_value,
        unnest([newer.size_bytes, newer.row_count]) AS new_value,
        unnest([262144, 1000]) AS allowance
    FROM manifest_entries AS newer
    JOIN manifest_entries AS older ON older.build_no = newer.previous_build_no AND older.path = newer.path
    WHERE newer.content_type = 'text/csv' AND older.content_type = 'text/csv')
WHERE old_value > 0 AND new_value > 2 * old_value AND new_value - old_value > allowance

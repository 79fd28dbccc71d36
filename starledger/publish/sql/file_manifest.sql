SELECT
    folder_id, file_name AS path, sha256(content) AS sha256, strlen(content) AS size_bytes,
    CASE
        WHEN file_name LIKE '%.csv' THEN 'text/csv'
        WHEN file_name LIKE '%.json' THEN 'application/json'
        ELSE 'application/octet-stream'
    END AS content_type,
    CASE WHEN file_name LIKE '%.csv' THEN
        len(string_split(regexp_replace(regexp_replace(content, '"[^"]*"', 'x', 'g'), '\n$', ''), chr(10))) - 1
    END AS row_count
FROM export_files

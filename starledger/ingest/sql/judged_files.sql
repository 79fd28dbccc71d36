SELECT
    file_id, file_path, document,
    try_cast(document ->> '$._meta.fetched_at' AS TIMESTAMPTZ) AS meta_fetched_at,
    CASE
        WHEN NOT regexp_full_match(file_path, 'extract_date=[^/]*/owner=[^/]*/repo=[^/]*/[^/]*\.json') THEN 'path'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN (document ->> '$._meta.entity') IS DISTINCT FROM 'repository' THEN 'entity'
        WHEN meta_fetched_at IS NULL THEN 'fetch_time'
    END AS reason
FROM (SELECT *, try(json(content)) AS document FROM snapshot_files)

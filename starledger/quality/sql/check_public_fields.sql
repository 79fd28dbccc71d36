WITH places (origin, source_id, place, kind, names) AS (
    SELECT 'folder', folder_id, file_name, 'header', string_split(regexp_extract(content, '^[^\r\n]*'), ',')
    FROM export_files WHERE file_name LIKE '%.csv' AND content <> ''
    UNION ALL
    SELECT 'folder', folder_id, file_name, 'record', try(json_keys(content))
    FROM export_files WHERE file_name = 'build_meta.json'
    UNION ALL SELECT 'build', build_no, 'build_meta', 'record', try(json_keys(build_meta)) FROM site_builds
    UNION ALL SELECT 'build', build_no, 'manifest', 'manifest', try(json_keys(manifest)) FROM site_builds
    UNION ALL
    SELECT 'build', build_no, 'manifest_file', 'entry', flatten(try(json_keys(manifest, '$.files[*]')))
    FROM site_builds
)
SELECT DISTINCT origin, source_id, place, field_name
FROM (SELECT *, unnest(names) AS field_name FROM places)
WHERE NOT CASE kind
    WHEN 'header' THEN field_name IN (SELECT column_name FROM dataset_columns)
    WHEN 'record' THEN field_name IN (
        'build_id', 'generated_at', 'snapshot_date', 'source_run_date', 'dbt_test_passed', 'datasets_dir',
        'dataset_version', 'git_commit', 'git_branch', 'exporter_version')
    WHEN 'manifest' THEN field_name IN ('dataset_version', 'generated_at', 'snapshot_date', 'files')
    ELSE field_name IN ('path', 'sha256', 'size_bytes', 'row_count', 'content_type')
END

WITH expected AS (
    SELECT
        folder_id,
        unnest((SELECT list(DISTINCT dataset || '.csv') || ['build_meta.json'] FROM dataset_columns)) AS file_name
    FROM (SELECT DISTINCT folder_id FROM export_files)
)
SELECT folder_id, file_name, 'missing' AS side FROM expected ANTI JOIN export_files USING (folder_id, file_name)
UNION ALL
SELECT folder_id, file_name, 'unexpected' FROM export_files ANTI JOIN expected USING (folder_id, file_name)

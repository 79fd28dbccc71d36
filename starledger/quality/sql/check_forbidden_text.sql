SELECT folder_id, file_name, pattern, len(string_split(lower(content), pattern)) - 1 AS hits
FROM (
    SELECT *, unnest([
        'node_id', 'owner_id', 'organization_id', 'homepage', 'email', 'github_token', 'dwh_password',
        'clickhouse_password', 'ghp_', 'github_pat_', 'akia', '-----begin', 'debug']) AS pattern
    FROM export_files)
WHERE hits > 0

-- uses: judged_files
SELECT
    file_id, meta_fetched_at,
    date_trunc('month', meta_fetched_at)::DATE AS meta_snapshot_month,
    coalesce(document ->> '$._meta.owner', '') AS meta_owner,
    coalesce(document ->> '$._meta.repo', '') AS meta_repo,
    coalesce(document ->> '$._meta.full_name', '') AS meta_full_name,
    greatest(try_cast(document ->> '$.data.id' AS BIGINT), 0) AS id,
    if(json_type(document, '$.data.language') = 'VARCHAR', document ->> '$.data.language', '') AS language,
    [if(json_type(item) = 'VARCHAR', item ->> '$', '') FOR item IN json_extract(document, '$.data.topics[*]')] AS topics,
    greatest(try_cast(document ->> '$.data.stargazers_count' AS BIGINT), 0) AS stargazers_count,
    greatest(try_cast(document ->> '$.data.forks_count' AS BIGINT), 0) AS forks_count,
    greatest(try_cast(document ->> '$.data.watchers_count' AS BIGINT), 0) AS watchers_count,
    (document ->> '$.data.archived') IS NOT DISTINCT FROM 'true' AS archived,
    try_cast(document ->> '$.data.pushed_at' AS TIMESTAMPTZ) AS pushed_at
FROM judged_files
WHERE reason IS NULL

SELECT
    build_no,
    record ->> 'build_id' AS build_id,
    try_cast(record ->> 'snapshot_date' AS DATE) AS snapshot_date,
    try_cast(record ->> 'source_run_date' AS DATE) AS source_run_date,
    try_cast(record ->> 'generated_at' AS TIMESTAMPTZ) AS generated_at,
    try_cast(record -> 'dbt_test_passed' AS BOOLEAN) AS dbt_test_passed,
    try_cast(record -> 'dataset_version' AS INT) AS dataset_version,
    record ->> 'datasets_dir' AS datasets_dir
FROM (SELECT build_no, try(json(build_meta)) AS record FROM site_builds)
WHERE json_type(record) = 'OBJECT'

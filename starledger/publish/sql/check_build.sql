-- uses: build_meta_scan, readable_manifests
SELECT
    builds.build_no, builds.output_root,
    coalesce(len(files), 0) AS file_count,
    coalesce(list_sum([entry.size_bytes FOR entry IN files]), 0)::BIGINT AS total_bytes,
    CASE
        WHEN records.build_no IS NULL THEN 'no_record'
        WHEN manifests.build_no IS NULL THEN 'no_manifest'
        WHEN dbt_test_passed IS NOT TRUE THEN 'tests_not_passed'
        WHEN file_count = 0 THEN 'no_files'
        ELSE 'ok'
    END AS verdict
FROM site_builds AS builds
LEFT JOIN build_meta_scan AS records ON records.build_no = builds.build_no
LEFT JOIN readable_manifests AS manifests ON manifests.build_no = builds.build_no

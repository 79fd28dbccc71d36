SELECT
    build_no, output_root,
    lag(build_no) OVER (PARTITION BY output_root ORDER BY build_no) AS previous_build_no,
    from_json(
        manifest -> 'files',
        '[{"path": "VARCHAR", "sha256": "VARCHAR", "size_bytes": "BIGINT", "content_type": "VARCHAR",
           "row_count": "BIGINT"}]') AS files
FROM site_builds
WHERE try(json_type(manifest)) = 'OBJECT'

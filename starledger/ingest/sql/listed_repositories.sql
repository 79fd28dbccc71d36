-- uses: repo_url_parse
SELECT
    owner, repo, count(*) AS catalog_lines, min(line_no) AS first_line_no,
    'extract_date=2026-05-01/owner=' || owner || '/repo=' || repo IN (
        SELECT regexp_extract(file_path, '^(.*)/[^/]*\.json$', 1) FROM snapshot_files) AS has_landed
FROM repo_url_parse
WHERE reject_reason IS NULL
GROUP BY owner, repo

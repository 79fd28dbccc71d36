-- uses: listed_repositories
SELECT
    regexp_replace(lower(owner || '/' || repo), '\.git$', '') AS repository,
    sum(catalog_lines)::BIGINT AS line_count, count(*) AS name_count, min(first_line_no) AS first_line_no
FROM listed_repositories
GROUP BY repository
HAVING line_count > 1

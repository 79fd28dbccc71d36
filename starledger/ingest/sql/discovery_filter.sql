SELECT
    (row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id))::INT AS result_no,
    id, html_url, stargazers_count, pushed_at, updated_at
FROM search_candidates
WHERE contains(lower(readme), 'data warehouse') AND NOT archived AND NOT fork AND pushed_at::DATE >= '2025-05-05'
QUALIFY result_no <= 10

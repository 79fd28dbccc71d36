-- uses: listed_repositories, earliest_successes
SELECT
    listed.owner, listed.repo, catalog_lines,
    CASE WHEN has_landed THEN 'skipped' WHEN response_id IS NULL THEN 'failed' ELSE 'saved' END AS outcome,
    response_id, date_trunc('second', fetched_at) AS fetched_at
FROM listed_repositories AS listed
LEFT JOIN earliest_successes AS answer
    ON answer.owner = listed.owner AND answer.repo = listed.repo AND run_month = '2026-05-01' AND NOT has_landed

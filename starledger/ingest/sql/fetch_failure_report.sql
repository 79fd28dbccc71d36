-- uses: repo_url_parse, fetch_snapshots, judged_responses
SELECT
    line_no, url, owner, repo,
    coalesce(reject_reason, CASE
        WHEN attempts IS NULL THEN 'not_logged' WHEN newest.status IS NULL THEN 'no_answer'
        WHEN newest.status >= 400 THEN 'http_error' ELSE 'bad_body' END) AS reason,
    newest.status AS status_code, coalesce(attempts, 0) AS attempt_count, newest.fetched AS last_attempt_at
FROM repo_url_parse
LEFT JOIN fetch_snapshots USING (owner, repo)
LEFT JOIN (
    SELECT
        owner, repo, count(DISTINCT response_id) AS attempts,
        max({'fetched': fetched_at, 'id': response_id, 'status': status_code}) AS newest
    FROM judged_responses WHERE run_month = '2026-05-01' GROUP BY ALL
) USING (owner, repo)
WHERE reject_reason IS NOT NULL OR outcome = 'failed'

-- uses: earliest_successes
SELECT run_month, owner, repo, response_id, date_trunc('second', fetched_at) AS fetched_at FROM earliest_successes

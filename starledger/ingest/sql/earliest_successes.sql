-- uses: judged_responses
SELECT * FROM judged_responses
WHERE is_ok
QUALIFY row_number() OVER (PARTITION BY run_month, owner, repo ORDER BY fetched_at, response_id) = 1

-- uses: judged_responses
SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS request_count,
    count(*) FILTER (is_ok) AS ok_count,
    count(*) FILTER (status_code IN (403, 429)) AS refused_count,
    count(*) FILTER (status_code = 404) AS not_found_count,
    count(*) FILTER (status_code IS NULL) AS no_answer_count,
    count(*) FILTER (NOT is_ok AND status_code NOT IN (403, 404, 429)) AS other_failure_count,
    avg((NOT is_ok)::INT) AS failure_rate
FROM judged_responses
GROUP BY hour_start

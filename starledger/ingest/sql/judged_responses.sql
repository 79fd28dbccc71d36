SELECT DISTINCT
    *,
    date_trunc('month', run_date)::DATE AS run_month,
    coalesce(status_code < 400 AND try(json_type(body)) = 'OBJECT', false) AS is_ok
FROM fetch_responses

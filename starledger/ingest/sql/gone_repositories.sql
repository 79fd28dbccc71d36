-- uses: listed_repositories
WITH last_verdicts AS (
    SELECT
        owner, repo, status_code, fetched_at AS reported_at,
        max(fetched_at) FILTER (status_code < 400) OVER (PARTITION BY owner, repo) AS last_seen_at
    FROM fetch_responses
    WHERE status_code < 400 OR status_code IN (404, 410, 451)
    QUALIFY row_number() OVER (PARTITION BY owner, repo ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * EXCLUDE (has_landed) FROM listed_repositories JOIN last_verdicts USING (owner, repo) WHERE status_code >= 400

-- uses: current_state
SELECT
    id, meta_full_name AS repo_full_name, count(*) OVER (PARTITION BY id) AS name_count, stargazers_count,
    (sum(stargazers_count) OVER (PARTITION BY id) - stargazers_count)::BIGINT AS surplus_stars
FROM current_state
WHERE id <> 0
QUALIFY name_count > 1 AND row_number() OVER (PARTITION BY id ORDER BY meta_fetched_at DESC, meta_full_name DESC) = 1

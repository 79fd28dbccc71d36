-- uses: ranked_rows
SELECT
    primary_language AS language,
    (row_number() OVER (PARTITION BY primary_language ORDER BY popularity_rank))::INT AS language_rank,
    meta_full_name AS repo_full_name, stargazers_count, repo_popularity_score
FROM ranked_rows
WHERE days_since_push <= 30
QUALIFY language_rank <= 10

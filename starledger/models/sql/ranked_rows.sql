-- uses: current_rows
SELECT *, row_number() OVER (ORDER BY repo_popularity_score DESC, stargazers_count DESC, meta_full_name)
    AS popularity_rank
FROM current_rows

-- uses: ranked_rows
SELECT
    popularity_rank, meta_full_name, meta_owner, meta_repo, meta_fetched_at, primary_language AS language, archived,
    fork, stargazers_count, forks_count, watchers_count, days_since_push::INT AS days_since_push,
    repo_popularity_score
FROM ranked_rows

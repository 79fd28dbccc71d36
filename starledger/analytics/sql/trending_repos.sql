-- uses: consecutive_months
SELECT
    snapshot_month, repo_full_name, primary_language, stargazers_count,
    stargazers_count - earlier.stargazers_count AS star_gain,
    (row_number() OVER (
        PARTITION BY snapshot_month ORDER BY star_gain DESC, stargazers_count DESC, repo_full_name))::INT
        AS trend_rank
FROM consecutive_months
WHERE star_gain > 0
QUALIFY trend_rank <= 10

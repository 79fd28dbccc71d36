-- uses: monthly_rows
SELECT
    *,
    CASE
        WHEN least(stars_before, stars_after) > greatest(2 * stargazers_count, stargazers_count + 9) THEN 'dip'
        WHEN stargazers_count > greatest(2 * stars_before, 2 * stars_after, stars_before + 9, stars_after + 9)
            THEN 'spike'
    END AS glitch
FROM (
    SELECT
        snapshot_month, repo_full_name, stargazers_count,
        lag(stargazers_count) OVER series AS stars_before, lead(stargazers_count) OVER series AS stars_after
    FROM monthly_rows
    WINDOW series AS (PARTITION BY repo_full_name ORDER BY snapshot_month))
WHERE stars_before IS NOT NULL AND stars_after IS NOT NULL AND glitch IS NOT NULL

-- uses: monthly_rows
WITH shares AS (
    SELECT
        snapshot_month, primary_language AS language, count(*) AS repo_count,
        sum(stargazers_count)::BIGINT AS total_stars,
        repo_count / sum(repo_count) OVER (PARTITION BY snapshot_month) AS repo_share,
        total_stars / nullif(sum(total_stars) OVER (PARTITION BY snapshot_month), 0) AS star_share
    FROM monthly_rows
    GROUP BY snapshot_month, primary_language
)
SELECT later.*, earlier.star_share AS previous_star_share
FROM shares AS later
LEFT JOIN shares AS earlier
    ON earlier.language = later.language AND earlier.snapshot_month + INTERVAL 1 MONTH = later.snapshot_month

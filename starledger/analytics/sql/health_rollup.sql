-- uses: repo_health
SELECT
    ['language_bucket', 'language', 'bucket', 'total'][grouping(language, freshness_bucket) + 1] AS grain,
    coalesce(language, '') AS language,
    coalesce(freshness_bucket, '') AS freshness_bucket,
    count(*) AS repo_count,
    sum(stargazers_count)::BIGINT AS total_stars,
    sum(open_issues_count)::BIGINT AS total_open_issues,
    count(*) FILTER (license_name <> '') AS licensed_repo_count,
    avg(repo_maturity_score) AS avg_maturity,
    avg(repo_popularity_score) AS avg_popularity
FROM repo_health
GROUP BY CUBE (language, freshness_bucket)
HAVING count(*) > 0

-- uses: usable_snapshots
SELECT
    *,
    coalesce(nullif(language, ''), 'Unknown') AS primary_language,
    coalesce(nullif(organization_login, ''), owner_login) AS owner_group,
    CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END AS listed_topics,
    DATE '2026-05-05' - pushed_at::DATE AS days_since_push,
    round_even(0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count), 4)
        AS repo_popularity_score
FROM usable_snapshots

-- uses: staged_history, current_state, repo_health, popularity_ranking, repo_top, repo_trend_monthly, site_kpis
-- uses: publish_language_summary, publish_owner_summary, publish_topic_summary
SELECT model, row_count, coalesce(stars, 0)::BIGINT AS total_stars, coalesce(forks, 0)::BIGINT AS total_forks
FROM (
    SELECT 'staged_history', count(*), sum(stargazers_count), sum(forks_count) FROM staged_history
    UNION ALL SELECT 'current_state', count(*), sum(stargazers_count), sum(forks_count) FROM current_state
    UNION ALL SELECT 'repo_latest', count(*), sum(stargazers_count), sum(forks_count) FROM current_state
    UNION ALL SELECT 'repo_health', count(*), sum(stargazers_count), sum(forks_count) FROM repo_health
    UNION ALL SELECT 'popularity_ranking', count(*), sum(stargazers_count), sum(forks_count) FROM popularity_ranking
    UNION ALL SELECT 'repo_top', count(*), sum(stargazers_count), sum(forks_count) FROM repo_top
    UNION ALL SELECT 'repo_trend_monthly', count(*), sum(stargazers_count), sum(forks_count) FROM repo_trend_monthly
    UNION ALL SELECT 'site_kpis', count(*), sum(total_stars), sum(total_forks) FROM site_kpis
    UNION ALL SELECT 'language_summary', count(*), sum(total_stars), sum(total_forks) FROM language_summary
    UNION ALL SELECT 'owner_summary', count(*), sum(total_stars), sum(total_forks) FROM owner_summary
    UNION ALL SELECT 'topic_summary', count(*), sum(total_stars), sum(total_forks) FROM topic_summary
    UNION ALL SELECT 'publish_language_summary', count(*), sum(total_stars), sum(total_forks)
        FROM publish_language_summary
    UNION ALL SELECT 'publish_owner_summary', count(*), sum(total_stars), sum(total_forks) FROM publish_owner_summary
    UNION ALL SELECT 'publish_topic_summary', count(*), sum(total_stars), sum(total_forks) FROM publish_topic_summary
) AS figures (model, row_count, stars, forks)

-- uses: site_kpis, monthly_totals, overview_repos, top_repos_by_stars, recent_trends
-- uses: top_languages, top_owners, top_topics
SELECT panel, row_no::INT AS row_no, label, stars
FROM (
    SELECT 'site_kpis', 1, snapshot_date::VARCHAR, total_stars FROM site_kpis
    UNION ALL
    SELECT 'monthly_totals', row_number() OVER (ORDER BY snapshot_month), snapshot_month::VARCHAR, total_stars
    FROM monthly_totals
    UNION ALL SELECT 'overview_repos', popularity_rank, repo_full_name, stargazers_count FROM overview_repos
    UNION ALL SELECT 'top_repos_by_rank', popularity_rank, repo_full_name, stargazers_count FROM top_repos_by_rank
    UNION ALL
    SELECT 'top_repos_by_stars', row_number() OVER (ORDER BY stargazers_count DESC, repo_full_name),
        repo_full_name, stargazers_count
    FROM top_repos_by_stars
    UNION ALL
    SELECT 'recent_trends', row_number() OVER (ORDER BY snapshot_month DESC, repo_full_name),
        repo_full_name, stargazers_count
    FROM recent_trends
    UNION ALL
    SELECT 'top_languages', row_number() OVER (ORDER BY total_stars DESC, repo_count DESC, language),
        language, total_stars
    FROM top_languages
    UNION ALL
    SELECT 'top_owners', row_number() OVER (ORDER BY total_stars DESC, repo_count DESC, owner_group),
        owner_group, total_stars
    FROM top_owners
    UNION ALL
    SELECT 'top_topics', row_number() OVER (ORDER BY total_stars DESC, repo_uniq_count DESC, topic),
        topic, total_stars
    FROM top_topics
) AS panels (panel, row_no, label, stars)

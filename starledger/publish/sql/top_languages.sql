-- uses: language_summary
SELECT language, repo_count, total_stars, avg_stars, median_stars, total_forks, stale_repo_count
FROM language_summary
ORDER BY total_stars DESC, repo_count DESC, language
LIMIT 25

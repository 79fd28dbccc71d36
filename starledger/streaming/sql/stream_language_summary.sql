-- uses: language_summary
SELECT language, repo_count, total_stars, total_forks, avg_stars, median_stars, archived_repo_count
FROM language_summary

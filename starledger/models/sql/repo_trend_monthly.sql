-- uses: monthly_rows
SELECT
    snapshot_month, repo_full_name, meta_owner AS owner_login, meta_repo AS repo_name, primary_language,
    stargazers_count, forks_count, watchers_count, open_issues_count, repo_popularity_score
FROM monthly_rows

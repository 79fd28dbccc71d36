-- uses: top_repos_by_rank
SELECT * EXCLUDE (owner_login, repo_url, is_archived, is_fork) FROM top_repos_by_rank WHERE popularity_rank <= 15

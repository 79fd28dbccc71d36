-- uses: current_rows
SELECT meta_full_name AS repo_full_name, stargazers_count FROM current_rows
ORDER BY stargazers_count DESC, meta_full_name
LIMIT 15

-- uses: listed_repositories
SELECT owner, repo, DATE '2026-05-01' AS run_month, first_line_no FROM listed_repositories WHERE NOT has_landed

-- uses: owner_summary
SELECT
    owner_group, row_number() OVER ranking AS owner_rank, repo_count, total_stars,
    (sum(total_stars) OVER ranking)::BIGINT AS cumulative_stars,
    total_stars / nullif(sum(total_stars) OVER (), 0) AS star_share,
    cumulative_stars / nullif(sum(total_stars) OVER (), 0) AS cumulative_share
FROM owner_summary
WINDOW ranking AS (ORDER BY total_stars DESC, repo_count DESC, owner_group)

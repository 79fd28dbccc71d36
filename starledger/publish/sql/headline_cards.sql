-- uses: site_kpis, site_freshness
SELECT repo_count, total_stars, total_forks, build_no, days_since_snapshot, coalesce(is_fresh, false) AS is_fresh
FROM site_kpis POSITIONAL JOIN (SELECT * FROM site_freshness ORDER BY build_no DESC LIMIT 1)

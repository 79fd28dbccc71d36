-- uses: listed_repositories, usable_snapshots
WITH listed AS (
    SELECT owner || '/' || repo AS repo_full_name, true AS is_listed FROM listed_repositories
), fetched AS (
    SELECT
        meta_full_name AS repo_full_name, min(meta_snapshot_month) AS first_month,
        max(meta_snapshot_month) AS last_month, count(DISTINCT meta_snapshot_month) AS seen,
        max(last_month) OVER () AS newest
    FROM usable_snapshots
    GROUP BY meta_full_name
)
SELECT
    repo_full_name,
    CASE
        WHEN is_listed IS NULL THEN 'unlisted' WHEN seen IS NULL THEN 'never_fetched'
        WHEN last_month = newest THEN 'tracked' ELSE 'lapsed'
    END AS coverage,
    first_month, last_month, coalesce(seen, 0)::INT AS months_seen,
    coalesce(date_diff('month', first_month, newest) + 1 - seen, 0)::INT AS months_missed
FROM listed FULL JOIN fetched USING (repo_full_name)

-- uses: current_rows
SELECT
    meta_full_name, meta_owner, meta_repo, owner_login, organization_login, meta_snapshot_month, meta_fetched_at,
    primary_language AS language, license_name, archived, disabled, fork, stargazers_count, forks_count,
    watchers_count, subscribers_count, network_count, open_issues_count, created_at, updated_at, pushed_at,
    (DATE '2026-05-05' - created_at::DATE)::INT AS repo_age_days,
    (DATE '2026-05-05' - updated_at::DATE)::INT AS days_since_update,
    days_since_push::INT AS days_since_push,
    greatest(
        list_sum([license_name <> '', homepage <> '', has_issues, has_discussions, has_wiki, has_pages,
                  allow_forking]::INT[]) - 2 * list_sum([archived, disabled]::INT[]),
        0)::INT AS repo_maturity_score,
    repo_popularity_score,
    CASE
        WHEN days_since_push IS NULL THEN 'unknown'
        WHEN days_since_push <= 30 THEN 'active'
        WHEN days_since_push <= 90 THEN 'warm'
        WHEN days_since_push <= 180 THEN 'stale'
        ELSE 'cold'
    END AS freshness_bucket
FROM current_rows

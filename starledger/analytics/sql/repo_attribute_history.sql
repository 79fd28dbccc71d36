-- uses: usable_snapshots
WITH fetches AS (
    SELECT * FROM usable_snapshots
    QUALIFY row_number() OVER (PARTITION BY meta_full_name, meta_fetched_at ORDER BY snapshot_id DESC) = 1
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY meta_full_name ORDER BY meta_fetched_at)
        - row_number() OVER (
            PARTITION BY meta_full_name, full_name, language, license_name, archived ORDER BY meta_fetched_at)
        AS island
    FROM fetches
), versions AS (
    SELECT
        meta_full_name, full_name, language, license_name, archived,
        min(meta_fetched_at) AS valid_from, count(*) AS fetch_count
    FROM islands
    GROUP BY meta_full_name, full_name, language, license_name, archived, island
)
SELECT *, (row_number() OVER series)::INT AS version_no, lead(valid_from) OVER series AS valid_to
FROM versions
WINDOW series AS (PARTITION BY meta_full_name ORDER BY valid_from)

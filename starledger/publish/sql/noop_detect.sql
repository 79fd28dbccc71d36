-- uses: readable_manifests
WITH builds AS (
    SELECT *, list_filter(coalesce(files, []), lambda entry: entry.content_type = 'text/csv') AS datasets
    FROM readable_manifests
), compared AS (
    SELECT *, lag(datasets) OVER (PARTITION BY output_root ORDER BY build_no) AS earlier FROM builds
)
SELECT
    build_no, output_root, previous_build_no,
    CASE WHEN previous_build_no IS NOT NULL THEN len(list_distinct([
        entry.path FOR entry IN datasets || earlier
        IF NOT (list_contains(datasets, entry) AND list_contains(earlier, entry))]))
    END AS changed_files,
    coalesce(changed_files = 0, false) AS no_op
FROM compared

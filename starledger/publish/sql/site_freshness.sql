-- uses: build_meta_scan
SELECT
    *,
    date_diff('hour', generated_at::TIMESTAMP, TIMESTAMP '2026-05-05 18:30:00') AS hours_since_generated,
    (DATE '2026-05-05' - snapshot_date)::INT AS days_since_snapshot,
    coalesce(dbt_test_passed AND hours_since_generated <= 48, false) AS is_fresh
FROM build_meta_scan

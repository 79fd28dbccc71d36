-- uses: new_urls, fetch_snapshots
SELECT
    (SELECT count(*) FROM new_urls) AS found,
    (SELECT count(*) FROM new_urls WHERE is_new) AS added,
    (SELECT count(*) FROM new_urls WHERE NOT is_new) AS existed,
    coalesce(sum(catalog_lines), 0)::BIGINT AS total,
    count(*) FILTER (outcome = 'saved') AS saved,
    total - saved AS skipped,
    coalesce(sum(catalog_lines) FILTER (outcome = 'failed'), 0)::BIGINT AS failed
FROM fetch_snapshots

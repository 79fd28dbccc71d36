-- uses: search_results_flatten, catalog_scan
SELECT url, search_id, page_no, item_no, url NOT IN (SELECT url FROM catalog_scan) AS is_new
FROM search_results_flatten
WHERE is_first

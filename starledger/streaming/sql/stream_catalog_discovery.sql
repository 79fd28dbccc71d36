-- uses: search_results_flatten, catalog_scan
SELECT url, min(search_id) AS first_search_id, count(DISTINCT search_id) AS search_count
FROM search_results_flatten ANTI JOIN catalog_scan USING (url)
GROUP BY url

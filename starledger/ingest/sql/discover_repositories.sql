-- uses: new_urls
SELECT row_number() OVER (ORDER BY is_new, line_no, search_id, page_no, item_no) AS entry_no, url, is_new
FROM (SELECT *, false AS is_new FROM catalog_scan UNION ALL BY NAME SELECT * FROM new_urls WHERE is_new)

SELECT * FROM (SELECT line_no, regexp_replace(url, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS url FROM catalog_urls)
WHERE url <> ''

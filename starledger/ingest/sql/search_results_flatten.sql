WITH good AS (
    SELECT DISTINCT search_id, page_no, try(body ->> '$.items[*]') AS items
    FROM search_pages
    WHERE status_code < 400 AND json_valid(body) AND page_no >= 1
), reached AS (
    SELECT * FROM good
    WHERE page_no - 1 = (
        SELECT count(*) FROM good AS earlier
        WHERE earlier.search_id = good.search_id AND earlier.page_no < good.page_no AND len(earlier.items) >= 10)
), listed AS (
    SELECT search_id, page_no, generate_subscripts(items, 1)::INT AS item_no, unnest(items) ->> 'html_url' AS url
    FROM reached
)
SELECT *, row_number() OVER (PARTITION BY url ORDER BY search_id, page_no, item_no) = 1 AS is_first
FROM listed
WHERE url <> ''

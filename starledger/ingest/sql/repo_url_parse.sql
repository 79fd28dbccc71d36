-- uses: catalog_scan
WITH pieces AS (
    SELECT *, string_split(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^?#]*)', 1), '/') AS pieces
    FROM catalog_scan
), judged AS (
    SELECT *, list_filter(pieces[2:], lambda piece: piece <> '') AS parts,
        CASE
            WHEN pieces[1] NOT IN ('forge.example', 'www.forge.example') OR len(parts) < 2 THEN 'invalid'
            WHEN len(parts) > 2 OR contains(parts[2], 'forge.example') THEN 'malformed'
        END AS reject_reason
    FROM pieces
)
SELECT
    line_no, url, reject_reason,
    if(reject_reason IS NULL, parts[1], NULL) AS owner, if(reject_reason IS NULL, parts[2], NULL) AS repo
FROM judged

-- uses: current_rows
SELECT meta_full_name, topic, row_number() OVER (PARTITION BY meta_full_name, topic) > 1 AS is_repeat, stargazers_count
FROM (SELECT *, unnest(listed_topics) AS topic FROM current_rows)

-- uses: current_rows
WITH listings AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS uses
    FROM (SELECT meta_full_name, stargazers_count, unnest(list_distinct(topics)) AS topic FROM current_rows)
)
SELECT
    a.topic AS topic_a, b.topic AS topic_b, count(*) AS repo_count, sum(a.stargazers_count)::BIGINT AS total_stars,
    repo_count / (a.uses + b.uses - repo_count) AS jaccard,
    repo_count * (SELECT count(*) FROM current_rows) / (a.uses * b.uses) AS lift
FROM listings AS a JOIN listings AS b ON a.meta_full_name = b.meta_full_name AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.uses, b.uses

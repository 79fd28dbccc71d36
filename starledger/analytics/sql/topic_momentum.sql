-- uses: consecutive_months
SELECT
    snapshot_month, topic,
    count(*) FILTER (NOT had) AS adopted_count,
    count(*) FILTER (NOT has) AS dropped_count,
    count(*) FILTER (had AND has) AS kept_count,
    coalesce(sum(stargazers_count - earlier.stargazers_count) FILTER (had AND has), 0)::BIGINT AS star_change
FROM (
    SELECT *, list_contains(topics, topic) AS has, list_contains(earlier.topics, topic) AS had
    FROM (SELECT *, unnest(list_distinct(topics || earlier.topics)) AS topic FROM consecutive_months))
GROUP BY snapshot_month, topic

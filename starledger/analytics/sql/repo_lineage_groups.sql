-- uses: usable_snapshots
WITH RECURSIVE sightings AS (
    SELECT DISTINCT meta_full_name AS name, nullif(id, 0) AS id FROM usable_snapshots
), reach (name, other) AS (
    SELECT name, name FROM sightings
    UNION
    SELECT reach.name, there.name
    FROM reach JOIN sightings AS here ON here.name = reach.other JOIN sightings AS there ON there.id = here.id
), members AS (
    SELECT name, min(other) AS group_name FROM reach GROUP BY name
), sizes AS (
    SELECT group_name, count(DISTINCT name) AS name_count, count(DISTINCT id) AS id_count
    FROM members JOIN sightings USING (name)
    GROUP BY group_name
)
SELECT name AS meta_full_name, group_name, name_count, id_count FROM members JOIN sizes USING (group_name)

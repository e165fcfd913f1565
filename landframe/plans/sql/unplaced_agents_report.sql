-- Per agent table: rows, unplaced (null or -1), dangling (absent building) and the placed share.
WITH t AS (
    SELECT 'households' AS table_name, building_id FROM households
    UNION ALL SELECT 'jobs', building_id FROM jobs
    UNION ALL SELECT 'group_quarters', building_id FROM group_quarters
), k AS (
    SELECT t.table_name,
           t.building_id IS NULL OR t.building_id = -1 AS unplaced,
           NOT (t.building_id IS NULL OR t.building_id = -1) AND b.building_id IS NULL AS dangling
    FROM t LEFT JOIN buildings b ON t.building_id = b.building_id
)
SELECT table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE unplaced) AS BIGINT) AS unplaced,
       CAST(count(*) FILTER (WHERE dangling) AS BIGINT) AS dangling,
       CAST(count(*) - count(*) FILTER (WHERE unplaced) - count(*) FILTER (WHERE dangling) AS DOUBLE) / count(*) AS placed_share
FROM k GROUP BY 1

-- Load report: rows read, exact repeats, persons without a household, rows kept, unplaced agents.
WITH pd AS (SELECT DISTINCT * FROM persons),
q AS (SELECT count(*) AS n FROM pd WHERE household_id NOT IN (SELECT household_id FROM households WHERE household_id IS NOT NULL)),
u AS (
    SELECT 'households' AS t, count(*) FILTER (WHERE x.building_id IS NULL OR x.building_id = -1 OR b.building_id IS NULL) AS n
    FROM (SELECT DISTINCT * FROM households) x LEFT JOIN buildings b ON x.building_id = b.building_id
    UNION ALL
    SELECT 'jobs', count(*) FILTER (WHERE x.building_id IS NULL OR x.building_id = -1 OR b.building_id IS NULL)
    FROM (SELECT DISTINCT * FROM jobs) x LEFT JOIN buildings b ON x.building_id = b.building_id
    UNION ALL
    SELECT 'group_quarters', count(*) FILTER (WHERE x.building_id IS NULL OR x.building_id = -1 OR b.building_id IS NULL)
    FROM (SELECT DISTINCT * FROM group_quarters) x LEFT JOIN buildings b ON x.building_id = b.building_id
), c AS (
    SELECT 'parcels' AS t, (SELECT count(*) FROM parcels) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM parcels)) AS d
    UNION ALL SELECT 'buildings', (SELECT count(*) FROM buildings), (SELECT count(*) FROM (SELECT DISTINCT * FROM buildings))
    UNION ALL SELECT 'households', (SELECT count(*) FROM households), (SELECT count(*) FROM (SELECT DISTINCT * FROM households))
    UNION ALL SELECT 'persons', (SELECT count(*) FROM persons), (SELECT count(*) FROM pd)
    UNION ALL SELECT 'jobs', (SELECT count(*) FROM jobs), (SELECT count(*) FROM (SELECT DISTINCT * FROM jobs))
    UNION ALL SELECT 'group_quarters', (SELECT count(*) FROM group_quarters), (SELECT count(*) FROM (SELECT DISTINCT * FROM group_quarters))
)
SELECT c.t AS table_name, CAST(c.r AS BIGINT) AS rows_read, CAST(c.r - c.d AS BIGINT) AS repeated_rows,
       CAST(CASE WHEN c.t = 'persons' THEN (SELECT n FROM q) ELSE 0 END AS BIGINT) AS quarantined_rows,
       CAST(c.d - CASE WHEN c.t = 'persons' THEN (SELECT n FROM q) ELSE 0 END AS BIGINT) AS rows_kept,
       CAST(u.n AS BIGINT) AS unplaced_rows
FROM c LEFT JOIN u ON c.t = u.t

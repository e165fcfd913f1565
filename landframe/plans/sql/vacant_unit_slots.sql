-- One row per vacant unit of available residential buildings (sp_filter 0, hu_filter 0).
WITH occ AS (SELECT building_id, count(*) AS n FROM households GROUP BY 1),
v AS (
    SELECT b.building_id, b.residential_units - coalesce(occ.n, 0) AS vacant
    FROM buildings b LEFT JOIN occ ON b.building_id = occ.building_id
    WHERE b.sp_filter = 0 AND b.hu_filter = 0
)
SELECT building_id, CAST(s AS INT) AS slot FROM v, range(1, vacant + 1) t(s) WHERE vacant > 0

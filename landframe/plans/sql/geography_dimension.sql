-- Cities and school districts with their first parent area and, for districts, city.
WITH cla AS (
    SELECT city_id, arg_min(large_area_id, parcel_id) FILTER (WHERE large_area_id IS NOT NULL) AS la FROM parcels GROUP BY 1
), sla AS (
    SELECT school_id, arg_min(large_area_id, parcel_id) FILTER (WHERE large_area_id IS NOT NULL) AS la,
           arg_min(city_id, parcel_id) AS city FROM parcels GROUP BY 1
)
SELECT 'city' AS level, CAST(city_id AS INT) AS geo_id, CAST(NULL AS INT) AS city_id_parent, CAST(coalesce(la, 0) AS INT) AS large_area_id FROM cla
UNION ALL
SELECT 'school', CAST(school_id AS INT), CAST(city AS INT), CAST(coalesce(la, 0) AS INT) FROM sla

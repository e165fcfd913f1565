-- Share of each building type among the buildings of each large area.
SELECT large_area_id, building_type_id, buildings,
       buildings / sum(buildings) OVER (PARTITION BY large_area_id) AS share
FROM (
    SELECT CAST(coalesce(p.large_area_id, 0) AS INT) AS large_area_id, b.building_type_id,
           CAST(count(*) AS BIGINT) AS buildings
    FROM buildings b LEFT JOIN parcels p ON b.parcel_id = p.parcel_id
    GROUP BY 1, 2
)

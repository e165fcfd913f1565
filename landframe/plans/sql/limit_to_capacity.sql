-- Unplaced households per large area kept in household_id order up to the area's vacant available units.
WITH occ AS (SELECT building_id, count(*) AS n FROM households WHERE building_id IS NOT NULL AND building_id <> -1 GROUP BY 1),
cap AS (
    SELECT p.large_area_id, sum(b.residential_units - coalesce(occ.n, 0)) AS capacity
    FROM buildings b LEFT JOIN occ ON b.building_id = occ.building_id JOIN parcels p ON b.parcel_id = p.parcel_id
    WHERE b.sp_filter = 0 AND b.hu_filter = 0 AND b.residential_units - coalesce(occ.n, 0) > 0
    GROUP BY 1
), un AS (
    SELECT household_id, large_area_id,
           row_number() OVER (PARTITION BY large_area_id ORDER BY household_id) AS r
    FROM households WHERE (building_id IS NULL OR building_id = -1) AND large_area_id IS NOT NULL
)
SELECT un.household_id, un.large_area_id FROM un JOIN cap ON un.large_area_id = cap.large_area_id WHERE un.r <= cap.capacity

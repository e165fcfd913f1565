-- Households with the zone, city and large area of their building's parcel; -1 when missing.
SELECT h.household_id, h.persons, h.income,
       CAST(coalesce(p.zone_id, -1) AS INT) AS zone_id, CAST(coalesce(p.city_id, -1) AS INT) AS city_id,
       CAST(coalesce(p.large_area_id, -1) AS INT) AS large_area_id
FROM households h LEFT JOIN buildings b ON h.building_id = b.building_id LEFT JOIN parcels p ON b.parcel_id = p.parcel_id

-- Buildings, units and floor area per large area (parcel's; missing -> 0) and general type.
SELECT CAST(coalesce(p.large_area_id, 0) AS INT) AS large_area_id,
       CASE WHEN building_type_id BETWEEN 81 AND 84 THEN 'residential'
            WHEN building_type_id BETWEEN 21 AND 33 THEN 'industrial'
            WHEN building_type_id BETWEEN 41 AND 53 THEN 'office'
            WHEN building_type_id BETWEEN 61 AND 65 THEN 'retail'
            WHEN building_type_id = 71 OR building_type_id BETWEEN 91 AND 95 THEN 'institutional'
            ELSE 'other' END AS general_type,
       CAST(count(*) AS BIGINT) AS buildings,
       CAST(sum(residential_units) AS BIGINT) AS residential_units,
       CAST(sum(non_residential_sqft) AS BIGINT) AS non_residential_sqft
FROM buildings b LEFT JOIN parcels p ON b.parcel_id = p.parcel_id
GROUP BY 1, 2

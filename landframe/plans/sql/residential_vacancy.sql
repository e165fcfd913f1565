-- Per large area: units, occupants, vacant units (non-negative part), overfull buildings, vacancy rate.
WITH occ AS (SELECT building_id, count(*) AS n FROM households GROUP BY 1),
bb AS (
    SELECT CAST(coalesce(p.large_area_id, 0) AS INT) AS large_area_id, b.residential_units,
           coalesce(occ.n, 0) AS occupants, b.residential_units - coalesce(occ.n, 0) AS vacant
    FROM buildings b LEFT JOIN parcels p ON b.parcel_id = p.parcel_id LEFT JOIN occ ON b.building_id = occ.building_id
)
SELECT large_area_id,
       CAST(sum(residential_units) AS BIGINT) AS units,
       CAST(sum(occupants) AS BIGINT) AS households,
       CAST(sum(greatest(vacant, 0)) AS BIGINT) AS vacant_units,
       CAST(count(*) FILTER (WHERE vacant < 0) AS BIGINT) AS overfull_buildings,
       CASE WHEN sum(residential_units) = 0 THEN NULL
            ELSE CAST(sum(residential_units) - sum(occupants) AS DOUBLE) / sum(residential_units) END AS vacancy_rate
FROM bb GROUP BY 1

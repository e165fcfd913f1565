-- Mean household size by large area (null -> 0), race and head-age bin; households in special buildings.
SELECT CAST(coalesce(h.large_area_id, 0) AS INT) AS large_area_id, h.race_id,
       CAST(CASE WHEN age_of_head > -1 AND age_of_head <= 4 THEN 1 WHEN age_of_head > 4 AND age_of_head <= 17 THEN 2
                 WHEN age_of_head > 17 AND age_of_head <= 24 THEN 3 WHEN age_of_head > 24 AND age_of_head <= 34 THEN 4
                 WHEN age_of_head > 34 AND age_of_head <= 64 THEN 5 WHEN age_of_head > 64 AND age_of_head <= 200 THEN 6
            END AS INT) AS age_bin,
       CAST(count(*) AS BIGINT) AS households, avg(h.persons) AS mean_size,
       CAST(count(*) FILTER (WHERE b.sp_filter IN (-1, -2)) AS BIGINT) AS in_special
FROM households h LEFT JOIN buildings b ON h.building_id = b.building_id
GROUP BY 1, 2, 3

-- Per (year, large area): summed municipal household targets beside summed household controls.
WITH cla AS (
    SELECT city_id, arg_min(large_area_id, parcel_id) FILTER (WHERE large_area_id IS NOT NULL) AS la FROM parcels GROUP BY 1
), ct AS (
    SELECT t.year, CAST(coalesce(cla.la, 0) AS INT) AS large_area_id, sum(t.households) AS city_targets
    FROM municipal_targets t LEFT JOIN cla ON t.city_id = cla.city_id GROUP BY 1, 2
), cc AS (
    SELECT year, large_area_id, sum(total_number_of_households) AS controls FROM household_controls GROUP BY 1, 2
)
SELECT coalesce(ct.year, cc.year) AS year, coalesce(ct.large_area_id, cc.large_area_id) AS large_area_id,
       CAST(coalesce(city_targets, 0) AS BIGINT) AS city_targets, CAST(coalesce(controls, 0) AS BIGINT) AS controls,
       CAST(coalesce(city_targets, 0) - coalesce(controls, 0) AS BIGINT) AS difference
FROM ct FULL OUTER JOIN cc ON ct.year = cc.year AND ct.large_area_id = cc.large_area_id

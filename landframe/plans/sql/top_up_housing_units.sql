-- Per city whose 2021 household target exceeds its units: gap, units added (floor(1.1 * gap) if any eligible) and eligible units.
WITH u AS (SELECT p.city_id, sum(b.residential_units) AS u FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id GROUP BY 1),
e AS (
    SELECT p.city_id, sum(b.residential_units) AS e FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
    WHERE b.building_type_id IN (81, 82, 83) AND b.hu_filter = 0 AND b.sp_filter = 0 AND b.residential_units > 0 GROUP BY 1
), t AS (SELECT city_id, sum(households) AS t FROM municipal_targets WHERE year = 2021 GROUP BY 1),
g AS (SELECT t.city_id, t.t - coalesce(u.u, 0) AS gap FROM t LEFT JOIN u ON t.city_id = u.city_id)
SELECT g.city_id, CAST(g.gap AS BIGINT) AS gap,
       CAST(CASE WHEN coalesce(e.e, 0) > 0 THEN floor(g.gap * 1.1) ELSE 0 END AS BIGINT) AS added,
       CAST(coalesce(e.e, 0) AS BIGINT) AS eligible_units
FROM g LEFT JOIN e ON g.city_id = e.city_id WHERE g.gap > 0

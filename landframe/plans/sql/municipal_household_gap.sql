-- Per city on either side: 2021 target minus placed households now; a missing side counts as 0.
WITH a AS (
    SELECT p.city_id, count(*) AS actual
    FROM households h JOIN buildings b ON h.building_id = b.building_id JOIN parcels p ON b.parcel_id = p.parcel_id
    GROUP BY 1
), t AS (SELECT city_id, sum(households) AS target FROM municipal_targets WHERE year = 2021 GROUP BY 1)
SELECT coalesce(a.city_id, t.city_id) AS city_id, CAST(coalesce(target, 0) AS BIGINT) AS target,
       CAST(coalesce(actual, 0) AS BIGINT) AS actual, CAST(coalesce(target, 0) - coalesce(actual, 0) AS BIGINT) AS gap
FROM a FULL OUTER JOIN t ON a.city_id = t.city_id

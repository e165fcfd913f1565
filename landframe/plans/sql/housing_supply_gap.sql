-- Per city with a 2021 target: floor(max(demand / (1 - v) - supply, 0)).
WITH supply AS (
    SELECT p.city_id, sum(b.residential_units) AS supply
    FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id GROUP BY 1
)
SELECT t.city_id, CAST(t.households AS BIGINT) AS demand, CAST(coalesce(s.supply, 0) AS BIGINT) AS supply,
       CAST(floor(greatest(t.households / (1.0 - t.res_target_vacancy_rate) - coalesce(s.supply, 0), 0)) AS BIGINT) AS gap
FROM municipal_targets t LEFT JOIN supply s ON t.city_id = s.city_id
WHERE t.year = 2021

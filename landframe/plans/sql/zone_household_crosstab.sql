-- Placed households per zone by (income quartile, size class) and by (workers class, cars class).
WITH cuts AS (
    SELECT quantile_cont(CAST(income AS DOUBLE), [0.25, 0.5, 0.75]) AS c FROM households
), cls AS (
    SELECT p.zone_id,
           1 + CAST(c[1] < h.income AS INT) + CAST(c[2] < h.income AS INT) + CAST(c[3] < h.income AS INT) AS iq,
           CASE WHEN h.persons > 5 THEN 5 ELSE h.persons END AS size_class,
           CASE WHEN h.workers IS NULL THEN -1 WHEN h.workers > 3 THEN 3 ELSE h.workers END AS workers_class,
           CASE WHEN h.cars > 3 THEN 3 ELSE h.cars END AS cars_class
    FROM households h CROSS JOIN cuts
    JOIN buildings b ON h.building_id = b.building_id JOIN parcels p ON b.parcel_id = p.parcel_id
)
SELECT zone_id, 'income_size' AS dimension, CAST(iq AS INT) AS class_a, CAST(size_class AS INT) AS class_b,
       CAST(count(*) AS BIGINT) AS households
FROM cls GROUP BY 1, 2, 3, 4
UNION ALL
SELECT zone_id, 'workers_cars', CAST(workers_class AS INT), CAST(cars_class AS INT), CAST(count(*) AS BIGINT)
FROM cls GROUP BY 1, 2, 3, 4

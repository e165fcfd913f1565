-- Per building: quota of its city's positive 2021 household gap, newest vacant units first.
WITH occ AS (SELECT building_id, count(*) AS n FROM households WHERE building_id IS NOT NULL AND building_id <> -1 GROUP BY 1),
el AS (
    SELECT b.building_id, p.city_id, b.residential_units - coalesce(occ.n, 0) AS vacant,
           CAST(2021 - CASE WHEN b.year_built IS NULL OR b.year_built = 0 THEN 2021 ELSE b.year_built END AS DOUBLE) AS age
    FROM buildings b LEFT JOIN occ ON b.building_id = occ.building_id JOIN parcels p ON b.parcel_id = p.parcel_id
    WHERE b.residential_units > 0 AND b.hu_filter = 0 AND b.sp_filter = 0 AND b.residential_units - coalesce(occ.n, 0) > 0
), mom AS (
    SELECT city_id, sum(vacant * age) / sum(vacant) AS m, sum(vacant) AS w, sum(vacant * age * age) AS s2 FROM el GROUP BY 1
), sc AS (
    SELECT el.*, CASE WHEN sqrt(greatest(s2 / w - m * m, 0)) > 1e-12 THEN -(age - m) / sqrt(greatest(s2 / w - m * m, 0)) ELSE 0.0 END AS score
    FROM el JOIN mom ON el.city_id = mom.city_id
), placed AS (
    SELECT p.city_id, count(*) AS n FROM households h JOIN buildings b ON h.building_id = b.building_id
    JOIN parcels p ON b.parcel_id = p.parcel_id GROUP BY 1
), gap AS (
    SELECT t.city_id, t.households - coalesce(placed.n, 0) AS gap
    FROM (SELECT city_id, sum(households) AS households FROM municipal_targets WHERE year = 2021 GROUP BY 1) t
    LEFT JOIN placed ON t.city_id = placed.city_id
), q AS (
    SELECT sc.building_id,
           greatest(0, least(vacant, gap - coalesce(sum(vacant) OVER (PARTITION BY sc.city_id ORDER BY score DESC, building_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS quota
    FROM sc JOIN gap ON sc.city_id = gap.city_id WHERE gap.gap > 0
)
SELECT b.building_id, CAST(coalesce(q.quota, 0) AS INT) AS mcd_model_quota_out
FROM buildings b LEFT JOIN q ON b.building_id = q.building_id

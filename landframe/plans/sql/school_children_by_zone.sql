-- Children aged 5-17 of placed households, apportioned from school district to zone by parcel share.
WITH pl AS (
    SELECT b.building_id, p.school_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
), kids AS (
    SELECT pl.school_id, count(*) AS children
    FROM (SELECT DISTINCT * FROM persons) pp
    JOIN households h ON pp.household_id = h.household_id
    JOIN pl ON h.building_id = pl.building_id
    WHERE pp.age BETWEEN 5 AND 17
    GROUP BY 1
), pair AS (
    SELECT school_id, zone_id, count(*) AS n FROM parcels GROUP BY 1, 2
), sch AS (
    SELECT school_id, count(*) AS n FROM parcels GROUP BY 1
), terms AS (
    SELECT pair.zone_id, round_even(kids.children * (CAST(pair.n AS DOUBLE) / CAST(sch.n AS DOUBLE)), 0) AS t
    FROM pair JOIN sch ON pair.school_id = sch.school_id JOIN kids ON pair.school_id = kids.school_id
), z AS (SELECT DISTINCT zone_id FROM parcels)
SELECT z.zone_id, CAST(coalesce(sum(t), 0) AS BIGINT) AS children_5_17
FROM z LEFT JOIN terms ON z.zone_id = terms.zone_id
GROUP BY 1

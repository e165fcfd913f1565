-- Group-quarters residents with codes 501-599 in city 4 buildings, before and after setting the count to 25.
WITH m AS (
    SELECT count(*) AS c FROM group_quarters g JOIN buildings b ON g.building_id = b.building_id
    JOIN parcels p ON b.parcel_id = p.parcel_id
    WHERE g.gq_code > 500 AND g.gq_code < 600 AND p.city_id = 4
)
SELECT CAST(c AS BIGINT) AS before, CAST(CASE WHEN c = 0 THEN 0 ELSE 25 END AS BIGINT) AS after FROM m

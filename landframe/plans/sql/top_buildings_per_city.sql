-- The k = floor(2021 target / 100) best residential buildings per city by price; short cities reported.
WITH k AS (SELECT city_id, CAST(floor(sum(households) / 100) AS BIGINT) AS k FROM municipal_targets WHERE year = 2021 GROUP BY 1),
cand AS (
    SELECT p.city_id, b.building_id, CASE WHEN isnan(b.sqft_price_res) THEN NULL ELSE b.sqft_price_res END AS price
    FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
    WHERE b.building_type_id IN (81, 82, 83) AND b.sp_filter = 0
), r AS (
    SELECT cand.*, k.k, row_number() OVER (PARTITION BY cand.city_id ORDER BY price DESC NULLS LAST, building_id) AS rnk
    FROM cand JOIN k ON cand.city_id = k.city_id
), n AS (SELECT city_id, count(*) AS n FROM cand GROUP BY 1)
SELECT city_id, building_id, CAST(rnk AS INT) AS rank, CAST(0 AS BIGINT) AS shortfall FROM r WHERE rnk <= k
UNION ALL
SELECT k.city_id, CAST(NULL AS BIGINT), CAST(NULL AS INT), CAST(k.k - coalesce(n.n, 0) AS BIGINT)
FROM k LEFT JOIN n ON k.city_id = n.city_id WHERE coalesce(n.n, 0) < k.k

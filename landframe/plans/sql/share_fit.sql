-- Summed probabilities per zone against observed chooser shares: R-squared and Pearson correlation.
WITH r AS (
    SELECT building_id, row_number() OVER (ORDER BY building_id) AS rk, count(*) OVER () AS n FROM buildings
), ba AS (
    SELECT building_id, CAST(coalesce(stories, 0) AS DOUBLE) AS stories,
           ln(1 + CAST(coalesce(residential_units, 0) AS DOUBLE)) AS ln_units,
           coalesce(sp_filter = 0, false) AS available
    FROM buildings
), pairs AS (
    SELECT h.household_id, CAST(coalesce(h.income, 0) AS DOUBLE) AS income, r2.building_id, s.slot = 0 AS chosen,
           ba.stories, ba.ln_units, ba.available
    FROM households h JOIN r r1 ON h.building_id = r1.building_id
    CROSS JOIN range(0, 5) s(slot)
    JOIN r r2 ON r2.rk = ((r1.rk - 1 + s.slot) % r1.n) + 1
    JOIN ba ON ba.building_id = r2.building_id
), u AS (
    SELECT *, 0.01 * stories + 0.5 * ln_units - 0.000001 * income * stories AS utility FROM pairs
), m AS (
    SELECT *, max(CASE WHEN available THEN utility END) OVER (PARTITION BY household_id) AS mx FROM u
), e AS (
    SELECT *, CASE WHEN available THEN exp(utility - mx) ELSE 0.0 END AS ex FROM m
), pr AS (
    SELECT *, coalesce(ex / nullif(sum(ex) OVER (PARTITION BY household_id), 0), 0.0) AS probability FROM e
), z AS (SELECT b.building_id, p.zone_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id),
n AS (SELECT count(DISTINCT household_id) AS n FROM pr),
pz AS (SELECT z.zone_id, sum(probability) AS sp FROM pr JOIN z ON pr.building_id = z.building_id GROUP BY 1),
oz AS (SELECT z.zone_id, count(*) AS so FROM pr JOIN z ON pr.building_id = z.building_id WHERE chosen GROUP BY 1),
s AS (
    SELECT coalesce(sp, 0) / n.n AS pred, coalesce(so, 0) / n.n AS obs
    FROM pz FULL OUTER JOIN oz ON pz.zone_id = oz.zone_id CROSS JOIN n
)
SELECT CAST(count(*) AS BIGINT) AS zones,
       1 - sum(pow(obs - pred, 2)) / sum(pow(obs - (SELECT avg(obs) FROM s), 2)) AS r2,
       corr(obs, pred) AS corr
FROM s

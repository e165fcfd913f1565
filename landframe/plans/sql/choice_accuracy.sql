-- Share of choosers whose most probable available alternative (lowest id on ties) is their own building / zone.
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
), best AS (
    SELECT household_id, building_id AS predicted FROM (
        SELECT household_id, building_id,
               row_number() OVER (PARTITION BY household_id ORDER BY probability DESC, building_id) AS rn
        FROM pr WHERE available
    ) WHERE rn = 1
), own AS (SELECT household_id, building_id AS observed FROM pr WHERE chosen),
z AS (SELECT b.building_id, p.zone_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id),
x AS (
    SELECT best.predicted = own.observed AS eb, coalesce(zp.zone_id = zo.zone_id, false) AS ez
    FROM best JOIN own ON best.household_id = own.household_id
    LEFT JOIN z zp ON zp.building_id = best.predicted LEFT JOIN z zo ON zo.building_id = own.observed
)
SELECT 'building' AS level, CAST(count(*) AS BIGINT) AS choosers, avg(CAST(eb AS DOUBLE)) AS accuracy FROM x
UNION ALL
SELECT 'zone', CAST(count(*) AS BIGINT), avg(CAST(ez AS DOUBLE)) FROM x

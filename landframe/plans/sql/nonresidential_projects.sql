-- Non-residential sites taken per large area, most profit per square foot of land first, until job space suffices.
WITH far AS (SELECT unnest([0.25, 0.5, 1.0, 2.0, 3.0, 5.0, 7.5, 10.0])::DOUBLE AS far),
option AS (
    SELECT f.form, far, ceil(far / 0.85) * 12 AS height,
           (SELECT arg_min(c.cost_per_sqft, c.height_to) FROM construction_costs c WHERE c.form = f.form AND c.height_to >= ceil(far / 0.85) * 12) AS cost
    FROM (SELECT DISTINCT form FROM construction_costs WHERE form <> 'residential') f, far
), price AS (
    SELECT p.zone_id, avg(CASE WHEN sqft_price_nonres > 0 AND sqft_price_nonres < 1000 THEN sqft_price_nonres END) AS price
    FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id GROUP BY 1
), now AS (
    SELECT parcel_id, sum(CASE WHEN isnan(market_value) OR market_value < 0 THEN 0 ELSE coalesce(market_value, 0) END) AS land,
           sum(floor(coalesce(non_residential_sqft, 0) / 1000)) AS spaces
    FROM buildings GROUP BY 1
), site AS (
    SELECT p.parcel_id, p.large_area_id, p.parcel_sqft, o.form, coalesce(n.spaces, 0) AS spaces,
           p.parcel_sqft * (1 - coalesce(p.pct_undev, 0) / 100.0) * o.far AS gross,
           gross * 0.85 * price.price - gross * o.cost - coalesce(n.land, 0) AS profit
    FROM parcels p JOIN option o ON (p.max_far IS NULL OR o.far <= p.max_far) AND (p.max_height IS NULL OR o.height <= p.max_height)
    JOIN price ON p.zone_id = price.zone_id LEFT JOIN now n ON p.parcel_id = n.parcel_id
    WHERE p.is_developable IN (1, 2) AND p.parcel_sqft > 0 AND o.cost IS NOT NULL AND (p.max_dua IS NULL OR p.max_dua >= 0)
), best AS (
    SELECT *, floor(gross * 0.85 / 1000) - spaces AS net_spaces FROM site WHERE profit > 0
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY profit DESC, form, gross) = 1
), demand AS (
    SELECT large_area_id, count(DISTINCT job_id) AS jobs FROM jobs WHERE home_based_status = 0 AND large_area_id IS NOT NULL GROUP BY 1
), supply AS (SELECT p.large_area_id, sum(spaces) AS spaces FROM now JOIN parcels p ON now.parcel_id = p.parcel_id GROUP BY 1),
gap AS (
    SELECT d.large_area_id, floor(greatest(d.jobs / 0.9 - coalesce(s.spaces, 0), 0)) AS gap
    FROM demand d LEFT JOIN supply s ON d.large_area_id = s.large_area_id
), run AS (
    SELECT b.*, g.gap, coalesce(sum(net_spaces) OVER (PARTITION BY b.large_area_id ORDER BY round(profit / parcel_sqft, 2) DESC, parcel_id
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM best b JOIN gap g ON b.large_area_id = g.large_area_id WHERE net_spaces > 0
)
SELECT parcel_id, large_area_id, form, gross * 0.85 AS net_sqft, CAST(net_spaces AS BIGINT) AS net_spaces FROM run WHERE before < gap

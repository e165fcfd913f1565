-- Protection flag: -2 placeholder id range, -1 protected type or landmark, else 0.
SELECT building_id, CAST(f AS INT) AS sp_filter_out, f IS DISTINCT FROM sp_filter AS changed
FROM (
    SELECT building_id, sp_filter,
           CASE WHEN building_id BETWEEN 90000000 AND 99999999 THEN -2
                WHEN building_type_id IN (11, 13, 14, 52, 53, 92, 93, 94, 95) OR sp_filter = -1 THEN -1
                ELSE 0 END AS f
    FROM buildings
)

-- Percent not developable: 0 without zoning; 100 if not developable; +10 if partly; clipped to 0..100.
SELECT parcel_id,
       CAST(CASE WHEN is_developable IS NULL THEN 0
            ELSE least(greatest(CASE WHEN is_developable = 0 THEN 100
                                     WHEN is_developable = 2 THEN coalesce(pct_undev, 0) + 10
                                     ELSE coalesce(pct_undev, 0) END, 0), 100) END AS INT) AS pct_undev_out
FROM parcels

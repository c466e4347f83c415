-- uses: market_distances
SELECT accident_id, market_lat, market_lon, market_name, distance_m,
    (CASE WHEN distance_m = 0 THEN 500 ELSE ceil(distance_m / 500) * 500 END)::INT AS band_m
FROM (SELECT DISTINCT accident_id FROM pedestrian_involved)
LEFT JOIN market_distances USING (accident_id)
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY distance_m, market_lat, market_lon) = 1

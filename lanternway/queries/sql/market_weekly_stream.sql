-- uses: valid_rows, market_boxes
SELECT market_lat, market_lon, date_trunc('week', accident_date)::DATE AS week_start,
    count(DISTINCT accident_id) AS accidents,
    count(DISTINCT accident_id) FILTER (death_count > 0) AS fatal_accidents,
    min(delivered_at) AS first_reported_at
FROM valid_rows JOIN market_boxes
    ON latitude BETWEEN south_lat AND north_lat AND longitude BETWEEN west_lon AND east_lon
WHERE vehicle_type_major = '人' AND vehicle_type_minor <> '乘客'
GROUP BY ALL

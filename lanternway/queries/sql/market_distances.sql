-- uses: market_boxes, pedestrian_involved
SELECT market_lat, market_lon, market_name, p.*,
    2 * 6371000 * asin(sqrt(pow(sin(radians(latitude - market_lat) / 2), 2)
        + cos(radians(market_lat)) * cos(radians(latitude))
        * pow(sin(radians(longitude - market_lon) / 2), 2))) AS distance_m
FROM market_boxes, pedestrian_involved p
WHERE distance_m <= 3000

-- uses: market_segments
SELECT latitude, longitude, business_weekday, market_name, region, city, district, zipcode, area_road,
    rating, map_url, arg_max(opening_time, turn) OVER market_day AS opening_time,
    arg_max(closing_time, turn) OVER market_day AS closing_time,
    northeast_latitude, northeast_longitude, southwest_latitude, southwest_longitude
FROM market_segments
WINDOW market_day AS (PARTITION BY latitude, longitude, business_weekday)
QUALIFY turn = min(turn) OVER market_day

-- uses: market_segments
SELECT latitude AS market_lat, longitude AS market_lon, market_name,
    CASE WHEN regexp_matches(market_name || ' ' || area_road, '琉球|蘭嶼|綠島') THEN '東部與東部離島'
        ELSE region END AS region,
    city, district, area_road, coalesce(rating, 0) AS rating,
    coalesce(northeast_latitude, latitude + 0.005)::DECIMAL(10, 6) AS north_lat,
    coalesce(southwest_latitude, latitude - 0.005)::DECIMAL(10, 6) AS south_lat,
    coalesce(northeast_longitude, longitude + 0.005)::DECIMAL(10, 6) AS east_lon,
    coalesce(southwest_longitude, longitude - 0.005)::DECIMAL(10, 6) AS west_lon
FROM market_segments
QUALIFY turn = min(turn) OVER (PARTITION BY latitude, longitude)

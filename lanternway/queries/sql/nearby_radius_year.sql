-- uses: nearby_box
SELECT market_lat, market_lon, radius_m::INT AS radius_m, year_target, count(*) AS pedestrian_rows,
    count(DISTINCT accident_id) AS accidents
FROM nearby_box, range(500, 3001, 500) r(radius_m), unnest([accident_year::VARCHAR, 'all_sample']) y(year_target)
WHERE abs(latitude - market_lat) * 111000 <= radius_m AND abs(longitude - market_lon) * 111000 <= radius_m
GROUP BY ALL

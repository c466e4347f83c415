-- uses: market_distances
SELECT market_lat, market_lon, row_hash, market_name, accident_id, distance_m, latitude, longitude,
    accident_date, accident_time, accident_hour, death_count, injury_count, pdi_score,
    cause_analysis_minor_individual, weather_condition, light_condition, road_surface_condition
FROM market_distances JOIN (SELECT accident_id, pdi_score FROM described_accidents) USING (accident_id)
WHERE distance_m <= 500

-- uses: accident_weather
SELECT accident_id, death_count, injury_count, place.cell_lat, place.cell_lon, weather_hour,
    hash_value IS NOT NULL AS is_linked, hash_value, temperature_degree, rain_within_hour_mm, weather_code
FROM accident_facts JOIN accident_cell_hours place USING (accident_id) JOIN accident_weather USING (accident_id)

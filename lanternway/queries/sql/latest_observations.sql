-- uses: snapped_readings
SELECT * FROM snapped_readings
WHERE is_observation
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY cell_lat, cell_lon, weather_hour)

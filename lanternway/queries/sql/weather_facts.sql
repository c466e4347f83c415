-- uses: latest_observations, accident_cell_hours
SELECT sha256(concat_ws('|', weather_hour, cell_lon::DOUBLE, cell_lat::DOUBLE))[:32] AS hash_value,
    weather_hour AS observation_datetime, cell_lat, cell_lon,
    try_cast(temperature_2m_degree::VARCHAR AS DECIMAL(6, 2)) AS temperature_degree,
    try_cast(apparent_temperature_degree::VARCHAR AS DECIMAL(6, 2)) AS apparent_temperature_degree,
    try_cast(rain_mm::VARCHAR AS DECIMAL(6, 2)) AS rain_within_hour_mm,
    try_cast(precipitation_mm::VARCHAR AS DECIMAL(6, 2)) AS precipitation_mm,
    weather_code,
    try_cast(wind_speed_10m_km_per_h::VARCHAR AS DECIMAL(6, 2)) AS wind_speed_10m_km_per_h,
    try_cast(wind_gusts_10m_km_per_h::VARCHAR AS DECIMAL(6, 2)) AS wind_gusts_10m_km_per_h
FROM latest_observations SEMI JOIN accident_cell_hours USING (cell_lat, cell_lon, weather_hour)

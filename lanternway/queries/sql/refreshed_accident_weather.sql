-- uses: updated_stage, accident_cell_hours
WITH years AS (
    SELECT stage_year AS accident_year,
        5 * count(DISTINCT staged_file) FILTER (datetime_iso8601 IS NOT NULL)
            >= 4 * count(DISTINCT staged_file) AS passed
    FROM updated_stage GROUP BY ALL),
winners AS (
    SELECT *, true AS passed FROM updated_stage
    QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon, weather_hour
        ORDER BY request_id DESC NULLS LAST, point_no DESC, hour_no DESC, reading_id DESC) = 1)
SELECT a.*, coalesce(y.passed, false) AS year_loaded, w.passed IS NOT NULL AS is_linked,
    sha256(w.weather_hour || '|' || w.cell_lon::DOUBLE || '|' || w.cell_lat::DOUBLE)[:32] AS hash_value,
    try_cast(temperature_2m_degree::VARCHAR AS DECIMAL(6, 2)) AS temperature_degree,
    try_cast(rain_mm::VARCHAR AS DECIMAL(6, 2)) AS rain_within_hour_mm, weather_code
FROM accident_cell_hours a
LEFT JOIN years y USING (accident_year)
LEFT JOIN winners w USING (cell_lat, cell_lon, weather_hour, passed)

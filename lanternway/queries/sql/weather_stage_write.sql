-- uses: updated_stage
SELECT stage_year, stage_month, cell_lat, cell_lon,
    CASE WHEN request_id IS NULL THEN 'kept' WHEN was_there THEN 'replaced' ELSE 'added' END AS origin,
    request_id, count(*) AS staged_rows, sum(rain_mm) FILTER (NOT isnan(rain_mm)) AS rain_total_mm
FROM updated_stage
LEFT JOIN (SELECT DISTINCT stage_year, stage_month, cell_lat, cell_lon, true AS was_there FROM snapped_readings)
    USING (stage_year, stage_month, cell_lat, cell_lon)
GROUP BY ALL

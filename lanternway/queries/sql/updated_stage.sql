-- uses: snapped_readings, weather_flatten
WITH fetched AS (
    SELECT f.*, request_year AS stage_year, request_month AS stage_month,
        concat_ws('/', 'fetched', stage_year, stage_month, cell_lat, cell_lon) AS staged_file,
        try_strptime(datetime_iso8601, '%Y-%m-%dT%H:%M') AS weather_hour
    FROM weather_flatten f JOIN weather_responses USING (request_id))
SELECT * FROM (SELECT * FROM snapped_readings UNION ALL BY NAME SELECT * FROM fetched)
WHERE cell_lat IS NOT NULL AND cell_lon IS NOT NULL
QUALIFY rank() OVER (PARTITION BY stage_year, stage_month, cell_lat, cell_lon
    ORDER BY request_id DESC NULLS LAST, point_no DESC) = 1

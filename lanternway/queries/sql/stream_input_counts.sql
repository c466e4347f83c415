-- uses: valid_rows, snapped_readings
SELECT input_name, count(*) AS read_rows, count(*) FILTER (is_valid) AS valid_rows,
    count(*) FILTER (is_valid IS NOT TRUE) AS rejected_rows
FROM (SELECT 'accident_rows' AS input_name, row_id IN (SELECT row_id FROM valid_rows) AS is_valid FROM accident_rows
    UNION ALL SELECT 'weather_hours', weather_hour IS NOT NULL
        AND NOT isnan(latitude_round) AND NOT isnan(longitude_round) FROM snapped_readings)
GROUP BY input_name

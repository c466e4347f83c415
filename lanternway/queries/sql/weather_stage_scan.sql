-- uses: snapped_readings
SELECT stage_year, count(DISTINCT staged_file) AS files,
    files - count(DISTINCT staged_file) FILTER (datetime_iso8601 IS NOT NULL) AS unusable_files,
    count(reading_id) AS staged_rows, count(*) FILTER (is_observation) AS observations,
    observations - count(DISTINCT (weather_hour, cell_lat, cell_lon)) FILTER (is_observation)
        AS duplicate_observations,
    files > 0 AND unusable_files * 5 <= files AS passed
FROM (SELECT unnest(range(2021, 2027))::INT AS stage_year) LEFT JOIN snapped_readings USING (stage_year)
GROUP BY stage_year

-- uses: latest_observations, accident_cell_hours
WITH rates AS (
    SELECT CASE WHEN rain_mm IS NULL OR isnan(rain_mm) THEN 'unknown' WHEN rain_mm <= 0 THEN 'dry'
            WHEN rain_mm < 2.5 THEN 'light' WHEN rain_mm < 7.6 THEN 'moderate' ELSE 'heavy' END AS rain_band,
        CASE WHEN hour(weather_hour) BETWEEN 6 AND 17 THEN 'Day' ELSE 'Night' END AS time_slot,
        count(DISTINCT reading_id) AS cell_hours, count(accident_id) AS accidents,
        coalesce(sum(death_count), 0)::BIGINT AS deaths, coalesce(sum(injury_count), 0)::BIGINT AS injuries
    FROM latest_observations
    LEFT JOIN accident_cell_hours USING (cell_lat, cell_lon, weather_hour)
    LEFT JOIN accident_facts USING (accident_id)
    GROUP BY ALL)
SELECT *, 1000 * accidents / cell_hours AS rate_per_1000,
    rate_per_1000 / nullif(max(rate_per_1000) FILTER (rain_band = 'dry') OVER (PARTITION BY time_slot), 0)
        AS relative_rate
FROM rates

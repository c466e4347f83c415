-- uses: accident_weather
SELECT accident_id, hash_value IS NOT NULL AS is_linked, hash_value,
    coalesce(epoch(observation_datetime)::BIGINT // 3600 * 100000000
        + (cell_lat * 20 + 5000)::BIGINT * 10000 + (cell_lon * 20 + 5000)::BIGINT, -1) AS weather_record_id,
    death_count, injury_count
FROM accident_weather JOIN accident_facts USING (accident_id)

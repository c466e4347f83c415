-- uses: accident_weather
SELECT * EXCLUDE (accident_id), count(*) AS accidents
FROM accident_weather
WHERE hash_value IS NOT NULL
GROUP BY ALL

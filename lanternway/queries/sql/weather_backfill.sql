-- uses: refreshed_accident_weather
SELECT accident_year, accident_id[5:6]::INT AS accident_month, year_loaded, count(*) AS accidents,
    count(hash_value) AS linked_accidents, count(DISTINCT hash_value) AS weather_records,
    count(*) FILTER (rain_within_hour_mm > 0) AS rainy_accidents
FROM refreshed_accident_weather
WHERE accident_year <= 2025
GROUP BY ALL

-- uses: refreshed_accident_weather
SELECT * EXCLUDE (accident_year, year_loaded) FROM refreshed_accident_weather WHERE accident_year = 2026

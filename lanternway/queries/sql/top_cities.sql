-- uses: city_standings
SELECT * EXCLUDE (n), metric_value - city_mean AS difference,
    CASE WHEN city_mean > 0 THEN 100 * difference / city_mean ELSE 0 END AS difference_pct
FROM city_standings
WHERE position_no <= 5

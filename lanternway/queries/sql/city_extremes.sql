-- uses: city_standings
SELECT period_label, metric, standing, city, metric_value, city_mean, metric_value - city_mean AS difference,
    CASE WHEN city_mean > 0 THEN 100 * difference / city_mean ELSE 0 END AS difference_pct
FROM (SELECT *, 'highest' AS standing FROM city_standings WHERE position_no = 1
    UNION ALL SELECT *, 'lowest' FROM city_standings WHERE position_no = n
    UNION ALL SELECT *, 'middle' FROM city_standings
        WHERE metric = 'accidents' AND position_no = CASE WHEN n >= 11 THEN 11 ELSE n // 2 + 1 END
    UNION ALL SELECT * REPLACE (NULL AS city, city_mean AS metric_value), 'middle' FROM city_standings
        WHERE metric = 'mean_pdi' AND position_no = 1)

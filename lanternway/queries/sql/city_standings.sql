-- uses: area_metrics
SELECT period_label, metric, row_number() OVER (league ORDER BY metric_value DESC, area)::INT AS position_no,
    area AS city, metric_value, avg(metric_value) OVER league AS city_mean, count(*) OVER league AS n
FROM area_metrics
WHERE area_level = 'city' AND metric IN ('accidents', 'mean_pdi')
WINDOW league AS (PARTITION BY period_label, metric)

-- uses: area_figures
SELECT period_label, try_cast(period_label AS INT) AS accident_year, area_level, parent_area, area,
    unnest(['accidents', 'mean_pdi', 'deaths', 'injuries']) AS metric,
    unnest([accidents, mean_pdi, deaths, injuries]) AS metric_value
FROM area_figures

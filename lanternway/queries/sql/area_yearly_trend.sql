-- uses: area_metrics
SELECT a.area_level, a.area, n.accident_year, n.metric, coalesce(c.metric_value, 0) AS metric_value,
    n.metric_value AS national_value, p.metric_value AS previous_value,
    CASE WHEN previous_value > 0 THEN coalesce(c.metric_value, 0) - previous_value END AS net_change,
    100 * net_change / previous_value AS change_pct,
    CASE WHEN previous_value IS NULL THEN '無前年資料'
        ELSE ['進步', '持平', '惡化'][sign(net_change) + 2] END AS trend
FROM (SELECT DISTINCT area_level, area FROM area_metrics WHERE area_level <> 'market') a
JOIN area_metrics n ON n.area_level = 'nation' AND n.accident_year IS NOT NULL
LEFT JOIN area_metrics c ON c.area_level = a.area_level AND c.area = a.area
    AND c.metric = n.metric AND c.accident_year = n.accident_year
LEFT JOIN area_metrics p ON p.area_level = a.area_level AND p.area = a.area
    AND p.metric = n.metric AND p.accident_year = n.accident_year - 1

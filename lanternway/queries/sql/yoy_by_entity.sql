-- uses: area_metrics
SELECT area_level, parent_area, area AS entity, c.accident_year, metric, c.metric_value,
    p.metric_value AS previous_value, c.metric_value - previous_value AS net_change,
    net_change / previous_value * 100 AS change_pct,
    row_number() OVER (PARTITION BY area_level, parent_area, c.accident_year, metric
        ORDER BY change_pct DESC, area)::INT AS position_no
FROM area_metrics c JOIN area_metrics p USING (area_level, parent_area, area, metric)
WHERE area_level IN ('city', 'market') AND p.accident_year = c.accident_year - 1 AND p.metric_value > 0

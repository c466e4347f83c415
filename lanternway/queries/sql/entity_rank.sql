-- uses: area_metrics
SELECT period_label, area_level, parent_area, area AS entity, metric, metric_value,
    rank() OVER (PARTITION BY period_label, area_level, parent_area, metric
        ORDER BY metric_value DESC)::INT AS rank_no
FROM area_metrics
WHERE area_level IN ('city', 'market')

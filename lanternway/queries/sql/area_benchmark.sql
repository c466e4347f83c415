-- uses: area_metrics
WITH known AS (SELECT * FROM area_metrics WHERE area_level IN ('city', 'region')),
graded AS (
    SELECT period_label, area_level, area, metric, coalesce(metric_value, 0) AS figure, benchmark,
        (figure - benchmark) / nullif(benchmark, 0) AS r
    FROM (SELECT period_label, area_level, metric, avg(metric_value) AS benchmark FROM known GROUP BY ALL)
    JOIN (SELECT DISTINCT area_level, area FROM known) USING (area_level)
    LEFT JOIN known USING (period_label, area_level, area, metric))
SELECT period_label, area_level, area, metric, figure AS metric_value, benchmark,
    figure - benchmark AS difference, 100 * r AS difference_pct,
    CASE WHEN r IS NULL THEN '無資料' WHEN r > 0.3 THEN '極危險' WHEN r > 0.15 THEN '危險'
        WHEN r > 0.05 THEN '注意' WHEN r >= -0.05 THEN '基準水準' ELSE '安全' END AS risk_level
FROM graded

-- uses: area_metrics
SELECT metric, city, national_region AS region,
    row_number() OVER (PARTITION BY metric ORDER BY
        list_position(['北部', '中部', '南部', '東部與東部離島', '其他離島'], national_region) NULLS LAST,
        sort_order, city)::INT AS display_order,
    coalesce(max(metric_value) FILTER (accident_year = 2021), 0) AS y2021,
    coalesce(max(metric_value) FILTER (accident_year = 2022), 0) AS y2022,
    coalesce(max(metric_value) FILTER (accident_year = 2023), 0) AS y2023,
    coalesce(max(metric_value) FILTER (accident_year = 2024), 0) AS y2024,
    coalesce(max(metric_value) FILTER (accident_year = 2025), 0) AS y2025,
    coalesce(max(metric_value) FILTER (accident_year = 2026), 0) AS y2026
FROM area_metrics JOIN city_regions ON city = area
WHERE area_level = 'city' AND metric IN ('accidents', 'mean_pdi')
GROUP BY metric, city, national_region, sort_order

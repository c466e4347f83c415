-- uses: area_figures
SELECT period_label, area_level, parent_area, area AS entity, accidents, mean_pdi,
    avg(accidents) OVER peers AS count_line, avg(mean_pdi) OVER peers AS pdi_line,
    accidents > count_line + 1e-9 AS is_frequent, mean_pdi > pdi_line + 1e-9 AS is_severe
FROM area_figures
WHERE area_level IN ('city', 'market')
WINDOW peers AS (PARTITION BY period_label, area_level, parent_area)
QUALIFY count(*) OVER peers >= 2

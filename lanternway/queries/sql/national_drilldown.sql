-- uses: extended_calendar_rows as valid_rows, extended_calendar as calendar_load, market_accidents
WITH history AS (
    SELECT request_no, metric, city, accident_year, pdi_score,
        CASE request_no WHEN 2 THEN accident_year = 2025 WHEN 3 THEN accident_year = 2020 ELSE true END AS is_selected
    FROM market_accidents, (VALUES (1), (2), (3), (4)) requests(request_no),
        (VALUES ('accidents'), ('mean_pdi')) metrics(metric)
    WHERE CASE request_no WHEN 2 THEN time_slot = 'Night' WHEN 3 THEN accident_quarter = 4
        WHEN 4 THEN accident_month = 12 AND weekday_no = 4 ELSE true END),
cells AS (
    SELECT request_no, metric, city, accident_year, IF(metric = 'accidents', count(*), avg(pdi_score)) AS metric_value
    FROM history GROUP BY request_no, metric, city, accident_year),
league AS (
    SELECT request_no, metric, city, IF(metric = 'accidents', count(*), avg(pdi_score)) AS selected_value,
        row_number() OVER (PARTITION BY request_no, metric ORDER BY selected_value DESC, city)::INT AS position_no
    FROM history WHERE is_selected GROUP BY request_no, metric, city),
shown AS (
    SELECT request_no, metric, city, row_number() OVER (PARTITION BY request_no, metric ORDER BY
        list_position(['北部', '中部', '南部', '東部與東部離島', '其他離島'], national_region) NULLS LAST,
        sort_order, city)::INT AS display_order
    FROM (SELECT DISTINCT request_no, metric, city FROM history) JOIN city_regions USING (city)
    WHERE request_no <> 2 OR national_region = '北部')
SELECT request_no, metric, city, accident_year, coalesce(metric_value, 0) AS metric_value, display_order,
    selected_value, position_no
FROM shown JOIN (SELECT DISTINCT request_no, accident_year FROM history) USING (request_no)
LEFT JOIN cells USING (request_no, metric, city, accident_year)
LEFT JOIN league USING (request_no, metric, city)

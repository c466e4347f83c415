-- uses: market_accidents
WITH requested AS (
    SELECT *, accident_year - [2025, 2024, 2025, accident_year][request_no] AS years_on,
        [true, region = '北部', city = '臺嵐市', true][request_no] AS in_area
    FROM market_accidents, unnest([1, 2, 3, 4]) r(request_no)
    WHERE [time_slot = 'Night', accident_quarter = 4, weekday_no = 6,
        accident_month = 7 AND time_slot = 'Day'][request_no]),
roles AS (
    SELECT *, 'entity' AS role, IF(request_no = 3, market_name, city) AS entity FROM requested WHERE in_area
    UNION ALL SELECT *, 'area', '' FROM requested WHERE in_area AND years_on = 0
    UNION ALL SELECT *, 'peer', IF(request_no = 3, city, region) FROM requested
        WHERE request_no IN (2, 3) AND years_on = 0),
figures AS (
    SELECT request_no, role, entity, years_on, unnest(['accidents', 'mean_pdi', 'deaths', 'injuries']) AS metric,
        unnest([count(*), avg(pdi_score), sum(death_count), sum(injury_count)]) AS figure
    FROM roles GROUP BY request_no, role, entity, years_on),
grades AS (
    SELECT request_no, metric, max(figure) FILTER (role = 'area') AS area_value,
        avg(figure) FILTER (role = 'peer') AS benchmark, (area_value - benchmark) / nullif(benchmark, 0) AS r
    FROM figures GROUP BY request_no, metric),
entities AS (
    SELECT request_no, entity, metric, max(figure) FILTER (years_on = 0) AS metric_value,
        max(figure) FILTER (years_on = -1) AS previous_value
    FROM figures WHERE role = 'entity' GROUP BY ALL HAVING metric_value IS NOT NULL)
SELECT request_no, entity, metric, metric_value,
    rank() OVER (PARTITION BY request_no, metric ORDER BY metric_value DESC)::INT AS rank_no, previous_value,
    100 * (metric_value - previous_value) / nullif(previous_value, 0) AS change_pct, area_value, benchmark,
    CASE WHEN benchmark = 0 THEN '無資料' WHEN r > 0.3 THEN '極危險' WHEN r > 0.15 THEN '危險'
        WHEN r > 0.05 THEN '注意' WHEN r >= -0.05 THEN '基準水準' WHEN r < -0.05 THEN '安全' END AS risk_level
FROM entities JOIN grades USING (request_no, metric)

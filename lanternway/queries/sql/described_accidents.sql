-- uses: accident_facts
SELECT *, year(accident_date)::INT AS accident_year, quarter(accident_date)::INT AS accident_quarter,
    month(accident_date)::INT AS accident_month, accident_time[:2]::INT AS accident_hour,
    accident_date + accident_time::TIME AS accident_at,
    latitude BETWEEN 21.755 AND 25.93916 AND longitude BETWEEN 119.30083 AND 124.56916 AS in_country,
    CASE WHEN longitude > 121.5 AND latitude < 24.5 THEN '東部' WHEN latitude > 24.45 THEN '北部'
        WHEN latitude > 23.45 THEN '中部' ELSE '南部' END AS region,
    CASE WHEN accident_type_major IN ('人與汽(機)車', '人與汽機車') THEN '人與車'
        WHEN accident_type_major = '汽(機)車本身' THEN '車輛本身' ELSE accident_type_major END AS type_group,
    CASE WHEN accident_hour BETWEEN 6 AND 17 THEN 'Day' ELSE 'Night' END AS time_slot,
    10 * death_count + 2 * injury_count AS severity,
    (CASE WHEN accident_hour >= 17 OR accident_hour = 0 THEN 1.5 ELSE 1 END)::DOUBLE AS weight,
    severity * weight AS pdi_score
FROM accident_facts

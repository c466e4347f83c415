-- uses: national_master
SELECT accident_id, market_lat, market_lon, market_name, city,
    CASE WHEN regexp_matches(area_road, '琉球|蘭嶼|綠島') THEN '東部與東部離島'
        ELSE coalesce(compare_region, '其他') END AS region,
    accident_year, accident_quarter, accident_month, accident_year || ' Q' || accident_quarter AS year_quarter,
    weekday_no, time_slot, death_count, injury_count, pdi_score
FROM national_master
JOIN (SELECT market_lat, market_lon, area_road FROM market_boxes) USING (market_lat, market_lon)
LEFT JOIN city_regions USING (city)
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY market_name, market_lat, market_lon) = 1

-- uses: market_load
SELECT *, dense_rank() OVER (ORDER BY region)::INT AS region_no,
    dense_rank() OVER (PARTITION BY region ORDER BY city)::INT AS city_no,
    dense_rank() OVER (PARTITION BY region, city ORDER BY district)::INT AS district_no,
    dense_rank() OVER (PARTITION BY region, city, district ORDER BY market_name)::INT AS market_no
FROM (SELECT CASE WHEN regexp_matches(market_name || ' ' || area_road, '琉球|蘭嶼|綠島') THEN '東部與東部離島'
            ELSE region END AS region,
        city, district, market_name, count(DISTINCT [latitude, longitude]) AS centres
    FROM market_load GROUP BY ALL)

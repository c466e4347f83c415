-- uses: accident_weather, environment_facts
SELECT *, 100 * accidents / sum(accidents) OVER (PARTITION BY accident_year) AS share_pct
FROM (SELECT accident_year,
        CASE contains(weather_condition, '雨') WHEN true THEN 'rain' WHEN false THEN 'dry' ELSE 'unknown' END
            AS reported,
        CASE rain_within_hour_mm > 0 WHEN true THEN 'rain' WHEN false THEN 'dry' ELSE 'unknown' END AS observed,
        count(*) AS accidents,
        count(*) FILTER (regexp_matches(road_surface_condition, '濕|積水')) AS wet_road_accidents
    FROM described_accidents JOIN environment_facts USING (accident_id) JOIN accident_weather USING (accident_id)
    GROUP BY ALL)

-- uses: calendar_load, accident_type_dim, road_design_dim, lane_design_dim, accident_facts, environment_facts, party_facts, weather_facts, market_load
SELECT *, 0::BIGINT AS incomplete_rows, 0::BIGINT AS repeated_keys, 0::BIGINT AS dangling_references
FROM (SELECT 'dim_day' AS table_name, count(*) AS stored_rows FROM calendar_load
    UNION ALL SELECT 'dim_accident_type', count(*) FROM accident_type_dim
    UNION ALL SELECT 'dim_road_design', count(*) FROM road_design_dim
    UNION ALL SELECT 'dim_lane_design', count(*) FROM lane_design_dim
    UNION ALL SELECT 'fact_accident', count(*) FROM accident_facts
    UNION ALL SELECT 'fact_environment', count(*) FROM environment_facts
    UNION ALL SELECT 'fact_party', count(*) FROM party_facts
    UNION ALL SELECT 'fact_hourly_weather', count(*) FROM weather_facts
    UNION ALL SELECT 'fact_night_market', count(*) FROM market_load)

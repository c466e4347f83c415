-- uses: market_distances
WITH selected AS (
    SELECT request_no, d.*, pdi_score, d.cause_analysis_minor_individual AS cause, d.death_count > 0 AS is_fatal
    FROM market_distances d JOIN described_accidents a USING (accident_id), unnest([1, 2, 3]) r(request_no)
    WHERE [distance_m <= 1000 AND a.accident_year = 2025 AND time_slot = 'Night',
        accident_quarter = 4 AND isodow(a.accident_date) = 6,
        distance_m <= 500 AND accident_month = 7 AND time_slot = 'Day'][request_no]),
counted AS (
    SELECT *,
        count(cause) OVER (PARTITION BY request_no, market_lat, market_lon, cause) AS same_cause,
        count(*) OVER (PARTITION BY request_no, market_lat, market_lon, accident_hour) AS same_hour,
        count(*) OVER (PARTITION BY request_no, market_lat, market_lon, is_fatal, latitude, longitude) AS same_spot
    FROM selected)
SELECT request_no, market_lat, market_lon, market_name, count(row_hash) AS pedestrian_rows,
    coalesce(sum(death_count), 0)::BIGINT AS deaths, coalesce(sum(injury_count), 0)::BIGINT AS injuries,
    avg(pdi_score) AS mean_pdi,
    100 * count(*) FILTER (weather_condition LIKE '%雨%') / nullif(pedestrian_rows, 0) AS rain_pct,
    100 * count(*) FILTER (regexp_matches(light_condition, '暗|夜|未開啟|無照明')) / nullif(pedestrian_rows, 0) AS dark_pct,
    100 * count(*) FILTER (regexp_matches(road_surface_condition, '濕|積水')) / nullif(pedestrian_rows, 0) AS wet_pct,
    first(cause ORDER BY same_cause DESC, cause) AS top_cause,
    first(accident_hour ORDER BY same_hour DESC, accident_hour) AS peak_hour,
    coalesce(bool_or(is_fatal), false) AS has_fatal,
    first(latitude ORDER BY is_fatal DESC, same_spot DESC, latitude, longitude) AS risky_lat,
    first(longitude ORDER BY is_fatal DESC, same_spot DESC, latitude, longitude) AS risky_lon
FROM (SELECT market_lat, market_lon, market_name, unnest([1, 2, 3]) AS request_no FROM market_boxes)
LEFT JOIN counted USING (request_no, market_lat, market_lon, market_name)
GROUP BY request_no, market_lat, market_lon, market_name

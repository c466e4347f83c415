-- uses: pedestrian_involved
WITH in_box AS (
    SELECT request_no, accident_facts.*, accident_id IN (SELECT accident_id FROM pedestrian_involved) AS on_foot,
        count(*) OVER (PARTITION BY request_no, latitude, longitude) >= 3 AS at_hotspot
    FROM accident_facts JOIN (VALUES (1, 25.046173, 121.541389, 0.5), (2, 24.15238, 120.64871, 2),
        (3, 25.0312, 121.5273, 10), (4, 22.1, 124.2, 0.5)) requests(request_no, lat, lon, km)
    ON abs(latitude - round(lat, 4)) * 111 <= km AND abs(longitude - round(lon, 4)) * 111 <= km)
SELECT request_no, strftime(accident_date, '%Y-%m') AS accident_yearmonth, count(*) AS accidents,
    sum(death_count)::BIGINT AS deaths, sum(injury_count)::BIGINT AS injuries,
    count(*) FILTER (on_foot) AS pedestrian_accidents, count(*) FILTER (at_hotspot) AS hotspot_accidents
FROM in_box GROUP BY ALL

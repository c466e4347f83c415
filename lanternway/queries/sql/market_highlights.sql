-- uses: within_radius
WITH counted AS (
    SELECT *, cause_analysis_minor_individual AS cause, death_count > 0 AS is_fatal,
        count(cause) OVER (PARTITION BY market_lat, market_lon, cause) AS same_cause,
        count(*) OVER (PARTITION BY market_lat, market_lon, accident_hour) AS same_hour,
        count(*) OVER (PARTITION BY market_lat, market_lon, is_fatal, latitude, longitude) AS same_spot
    FROM within_radius)
SELECT market_lat, market_lon, market_name,
    first_value(cause) OVER (market ORDER BY same_cause DESC, cause) AS top_cause,
    first_value(accident_hour) OVER (market ORDER BY same_hour DESC, accident_hour) AS peak_hour,
    is_fatal AS has_fatal, latitude AS risky_lat, longitude AS risky_lon, same_spot AS risky_rows
FROM counted
WINDOW market AS (PARTITION BY market_lat, market_lon)
QUALIFY row_number() OVER (market ORDER BY is_fatal DESC, same_spot DESC, latitude, longitude) = 1

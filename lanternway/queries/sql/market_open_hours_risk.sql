-- uses: national_master
WITH latest AS (
    SELECT latitude AS market_lat, longitude AS market_lon,
        strpos('一二三四五六日', business_weekday[3]) AS weekday_no,
        opening_time::TIME AS opens, closing_time::TIME AS closes
    FROM market_segments
    QUALIFY response_id = arg_max(response_id, turn) OVER (PARTITION BY latitude, longitude)),
swept AS (
    SELECT *, max(epoch(closes) + 1) OVER (PARTITION BY market_lat, market_lon, weekday_no ORDER BY opens
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM latest WHERE opens <= closes),
weeks AS (
    SELECT market_lat, market_lon,
        sum(greatest(epoch(closes) + 1 - greatest(epoch(opens), covered_until), 0)) AS covered
    FROM swept GROUP BY ALL),
hits AS (
    SELECT n.market_lat, n.market_lon, count(DISTINCT accident_id) AS total,
        count(DISTINCT accident_id) FILTER (opens IS NOT NULL) AS while_open
    FROM national_master n LEFT JOIN latest l ON l.market_lat = n.market_lat AND l.market_lon = n.market_lon
        AND l.weekday_no = n.weekday_no AND accident_at::TIME BETWEEN opens AND closes
    GROUP BY ALL)
SELECT market_lat, market_lon, market_name, coalesce(covered, 0)::INT AS open_seconds,
    coalesce(while_open, 0) AS open_accidents, coalesce(total - while_open, 0) AS closed_accidents,
    CASE WHEN open_seconds NOT IN (0, 604800) AND closed_accidents > 0
        THEN (open_accidents / open_seconds) / (closed_accidents / (604800 - open_seconds)) END AS rate_ratio
FROM market_boxes
LEFT JOIN weeks USING (market_lat, market_lon)
LEFT JOIN hits USING (market_lat, market_lon)

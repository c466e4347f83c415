-- uses: hotspots
WITH RECURSIVE spots AS (SELECT *, [latitude, longitude] AS id FROM hotspots),
links AS (
    SELECT a.id AS a, b.id AS b
    FROM spots a JOIN spots b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 50),
reached(id, other) AS (SELECT id, id FROM spots UNION SELECT id, b FROM reached JOIN links ON a = other)
SELECT latitude, longitude, accidents, root[1] AS cluster_lat, root[2] AS cluster_lon,
    count(*) OVER (PARTITION BY root) AS cluster_hotspots,
    sum(accidents) OVER (PARTITION BY root)::BIGINT AS cluster_accidents
FROM spots JOIN (SELECT id, min(other) AS root FROM reached GROUP BY id) USING (id)

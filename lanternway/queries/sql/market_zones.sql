-- uses: national_master
WITH RECURSIVE boxes AS (SELECT *, [market_lat, market_lon] AS id FROM market_boxes),
links AS (
    SELECT a.id AS a, b.id AS b FROM boxes a, boxes b
    WHERE greatest(a.south_lat, b.south_lat) <= least(a.north_lat, b.north_lat)
        AND greatest(a.west_lon, b.west_lon) <= least(a.east_lon, b.east_lon)),
reached(id, other) AS (SELECT id, id FROM boxes UNION SELECT id, b FROM reached JOIN links ON a = other),
zoned AS (SELECT id, min(other) AS root FROM reached GROUP BY id),
hits AS (SELECT id, root, accident_id FROM national_master JOIN zoned ON id = [market_lat, market_lon])
SELECT market_lat, market_lon, market_name, root[1] AS zone_lat, root[2] AS zone_lon,
    count(*) OVER (PARTITION BY root) AS zone_markets,
    (SELECT count(DISTINCT accident_id) FROM hits WHERE hits.id = z.id) AS own_accidents,
    (SELECT count(DISTINCT accident_id) FROM hits WHERE hits.root = z.root) AS zone_accidents
FROM boxes JOIN zoned z USING (id)

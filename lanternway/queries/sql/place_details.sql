-- uses: place_answers
WITH places AS (
    SELECT response_id, answer -> '$.result' AS place, answer ->> '$.result.name' AS title,
        greatest(strpos(title, '('), strpos(title, '（')) AS bracket
    FROM place_answers)
SELECT response_id,
    regexp_replace(
        CASE WHEN bracket = 0 OR regexp_matches(title[bracket:], '夜市|商圈') THEN title
            ELSE title[:bracket - 1] END,
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS market_name,
    try_cast(place ->> '$.geometry.location.lat' AS DECIMAL(10, 6)) AS latitude,
    try_cast(place ->> '$.geometry.location.lng' AS DECIMAL(10, 6)) AS longitude,
    try_cast(place ->> '$.geometry.viewport.northeast.lat' AS DECIMAL(10, 6)) AS northeast_latitude,
    try_cast(place ->> '$.geometry.viewport.northeast.lng' AS DECIMAL(10, 6)) AS northeast_longitude,
    try_cast(place ->> '$.geometry.viewport.southwest.lat' AS DECIMAL(10, 6)) AS southwest_latitude,
    try_cast(place ->> '$.geometry.viewport.southwest.lng' AS DECIMAL(10, 6)) AS southwest_longitude,
    try_cast(place ->> '$.rating' AS DOUBLE) AS rating,
    coalesce(place ->> '$.url', '未取得') AS map_url
FROM places
WHERE regexp_matches(title, '夜市|商圈')

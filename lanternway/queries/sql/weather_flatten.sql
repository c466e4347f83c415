WITH bodies AS (
    SELECT request_id, points,
        from_json(CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'ARRAY' THEN body
                ELSE '[' || body || ']' END,
            '[{"hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "apparent_temperature": ["DOUBLE"],
            "rain": ["DOUBLE"], "precipitation": ["DOUBLE"], "weather_code": ["INT"],
            "wind_speed_10m": ["DOUBLE"], "wind_gusts_10m": ["DOUBLE"]}}]') AS answers
    FROM weather_responses),
paired AS (
    SELECT request_id, generate_subscripts(answers, 1)::INT AS point_no, unnest(points) AS place,
        unnest(answers).hourly AS h
    FROM bodies WHERE len(answers) = len(points)),
accepted AS (
    SELECT *, coalesce(len(h.time) = ALL ([len(h.temperature_2m), len(h.apparent_temperature), len(h.rain),
        len(h.precipitation), len(h.weather_code), len(h.wind_speed_10m), len(h.wind_gusts_10m)]), false) AS usable
    FROM paired)
SELECT request_id, point_no, generate_subscripts(h.time, 1)::INT AS hour_no,
    (try_cast(round_even(place.lat / 0.05::DOUBLE, 0) AS INT) * 0.05)::DECIMAL(6, 2) AS cell_lat,
    (try_cast(round_even(place.lon / 0.05::DOUBLE, 0) AS INT) * 0.05)::DECIMAL(6, 2) AS cell_lon,
    unnest(h.time) AS datetime_iso8601, unnest(h.temperature_2m) AS temperature_2m_degree,
    unnest(h.apparent_temperature) AS apparent_temperature_degree, unnest(h.rain) AS rain_mm,
    unnest(h.precipitation) AS precipitation_mm, unnest(h.weather_code) AS weather_code,
    unnest(h.wind_speed_10m) AS wind_speed_10m_km_per_h, unnest(h.wind_gusts_10m) AS wind_gusts_10m_km_per_h
FROM accepted
WHERE usable AND request_id IN (
    SELECT request_id FROM accepted GROUP BY ALL HAVING count(*) FILTER (NOT usable) * 5 <= count(*))

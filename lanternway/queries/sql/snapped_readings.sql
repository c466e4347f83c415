SELECT *,
    (try_cast(round_even(latitude_round / 0.05::DOUBLE, 0) AS INT) * 0.05)::DECIMAL(6, 2) AS cell_lat,
    (try_cast(round_even(longitude_round / 0.05::DOUBLE, 0) AS INT) * 0.05)::DECIMAL(6, 2) AS cell_lon,
    CASE WHEN strftime(try_strptime(datetime_iso8601, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = datetime_iso8601
        THEN try_strptime(datetime_iso8601, '%Y-%m-%dT%H:%M') END AS weather_hour,
    weather_hour IS NOT NULL AND cell_lat + cell_lon IS NOT NULL AS is_observation
FROM weather_hours

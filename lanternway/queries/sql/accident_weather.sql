-- uses: weather_facts
SELECT accident_id, w.*
FROM accident_cell_hours a LEFT JOIN weather_facts w
    ON w.cell_lat = a.cell_lat AND w.cell_lon = a.cell_lon AND observation_datetime = weather_hour

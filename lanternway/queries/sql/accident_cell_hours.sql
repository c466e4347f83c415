-- uses: described_accidents
SELECT accident_id, accident_year,
    (round_even(latitude::DOUBLE / 0.05::DOUBLE, 0)::INT * 0.05)::DECIMAL(6, 2) AS cell_lat,
    (round_even(longitude::DOUBLE / 0.05::DOUBLE, 0)::INT * 0.05)::DECIMAL(6, 2) AS cell_lon,
    date_trunc('hour', accident_at + INTERVAL 30 MINUTE) AS weather_hour
FROM described_accidents

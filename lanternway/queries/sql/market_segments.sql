-- uses: market_addresses, market_opening_hours
SELECT * EXCLUDE (answer),
    row_number() OVER (ORDER BY fetched_at, response_id, period_no, segment_no) AS turn
FROM place_answers
JOIN place_details USING (response_id)
JOIN market_addresses USING (response_id)
JOIN market_opening_hours USING (response_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL

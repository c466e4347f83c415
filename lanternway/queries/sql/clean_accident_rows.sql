-- uses: valid_rows
SELECT row_id, delivered_at, accident_id, accident_date, accident_time, longitude, latitude,
    death_count, injury_count, party_sequence, speed_limit_primary_party, accident_category,
    accident_location
FROM valid_rows

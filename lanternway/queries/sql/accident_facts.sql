-- uses: valid_rows
SELECT accident_id, accident_date, accident_time, longitude, latitude, accident_category,
    accident_position_major, accident_position_minor, accident_type_major, accident_type_minor,
    death_count, injury_count
FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY delivered_at DESC, row_id) = 1

-- uses: valid_rows
SELECT *, ('0x' || left(sha256(to_json([*COLUMNS(*)])), 15))::BIGINT AS accident_type_id
FROM (SELECT DISTINCT accident_category, accident_position_major, accident_position_minor,
    accident_type_major, accident_type_minor FROM valid_rows)

-- uses: valid_rows
SELECT *, ('0x' || left(sha256(to_json([*COLUMNS(*)])), 15))::BIGINT AS road_design_id
FROM (SELECT DISTINCT road_type_primary_party, road_form_major, road_form_minor FROM valid_rows)

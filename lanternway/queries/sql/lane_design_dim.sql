-- uses: valid_rows
SELECT *, ('0x' || left(sha256(to_json([*COLUMNS(*)])), 15))::BIGINT AS lane_design_id
FROM (SELECT DISTINCT lane_divider_direction_major, lane_divider_direction_minor,
    lane_divider_main_general, lane_divider_fast_slow, lane_edge_marking FROM valid_rows)

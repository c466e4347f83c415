-- uses: valid_rows
SELECT accident_id,
    first_value(weather_condition) OVER (PARTITION BY accident_id ORDER BY delivered_at DESC, row_id)
        AS weather_condition,
    light_condition, speed_limit_primary_party, road_type_primary_party, road_form_major,
    road_form_minor, lane_divider_direction_major, lane_divider_direction_minor,
    lane_divider_main_general, lane_divider_fast_slow, lane_edge_marking, road_surface_pavement,
    road_surface_condition, road_surface_defect, road_obstacle, sight_distance_quality,
    sight_distance, traffic_signal_type, traffic_signal_action
FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY delivered_at, row_id) = 1

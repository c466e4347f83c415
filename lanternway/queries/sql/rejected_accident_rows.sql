-- uses: tested_rows
SELECT DISTINCT t.delivered_at, t.source_file, t.row_id::VARCHAR AS position,
    CASE WHEN NOT coalesce(regexp_full_match(t.accident_date, '[0-9]{8}'), false) THEN 'bad_accident_date'
        WHEN typed_time IS NULL THEN 'bad_accident_time'
        WHEN typed_lon IS NULL THEN 'bad_longitude'
        WHEN typed_lat IS NULL THEN 'bad_latitude'
        WHEN NOT has_casualties THEN 'bad_casualties_count'
        WHEN NOT has_sequence THEN 'bad_party_sequence'
        WHEN typed_date IS NULL THEN 'no_such_date'
        ELSE 'outside_calendar' END AS reason,
    r.accident_date, r.accident_time, r.longitude, r.latitude, r.casualties_count, r.party_sequence
FROM tested_rows t JOIN accident_rows r USING (row_id)
WHERE NOT is_valid

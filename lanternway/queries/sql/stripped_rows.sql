SELECT DISTINCT row_id, delivered_at, source_file,
    nullif(regexp_replace(COLUMNS(* EXCLUDE (row_id, delivered_at, source_file)),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
FROM accident_rows

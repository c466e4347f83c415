WITH cells AS (
    SELECT field_name, landed,
        nullif(regexp_replace(landed, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS stripped
    FROM (SELECT DISTINCT * FROM accident_rows)
    UNPIVOT INCLUDE NULLS (landed FOR field_name IN (COLUMNS(* EXCLUDE (row_id, delivered_at, source_file)))))
SELECT field_name, max_length, count(*) AS checked_rows, count(*) - count(stripped) AS missing_values,
    count(*) FILTER (stripped <> landed) AS padded_values, max(length(stripped))::INT AS longest,
    count(*) FILTER (length(stripped) > max_length) AS overlong_values
FROM csv_headers JOIN cells USING (field_name)
GROUP BY field_name, max_length

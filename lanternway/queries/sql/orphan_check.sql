-- uses: tested_rows, accident_facts
SELECT typed_date AS accident_date, typed_time AS accident_time, typed_lon AS longitude,
    typed_lat AS latitude,
    CASE WHEN year(typed_date) BETWEEN 2021 AND 2026 THEN 'no_valid_row' ELSE 'outside_calendar' END AS reason,
    count(*) AS orphan_rows, min(row_id) AS first_row_id
FROM tested_rows
ANTI JOIN accident_facts a ON a.accident_date = typed_date AND a.accident_time = typed_time
    AND a.longitude = typed_lon AND a.latitude = typed_lat
WHERE is_keyed
GROUP BY typed_date, typed_time, typed_lon, typed_lat

-- uses: place_details
WITH listed AS (
    SELECT response_id, json_extract(answer, '$.result.opening_hours.periods[*]') AS items
    FROM place_answers SEMI JOIN place_details USING (response_id)),
periods AS (
    SELECT response_id, period_no::INT AS period_no,
        (item ->> '$.open.day')::INT AS open_day, (item ->> '$.close.day')::INT AS close_day,
        regexp_replace(item ->> '$.open.time', '(..)(..)', '\1:\2:00') AS opens,
        regexp_replace(item ->> '$.close.time', '(..)(..)', '\1:\2:00') AS closes,
        closes <> '00:00:00' AND (close_day > open_day OR (close_day = 0 AND open_day <> 0)) AS overnight
    FROM (SELECT response_id, unnest(items) AS item, generate_subscripts(items, 1) AS period_no FROM listed)),
complete AS (SELECT * FROM periods WHERE open_day + close_day IS NOT NULL AND opens || closes IS NOT NULL),
segments AS (
    SELECT response_id, period_no, d + 1 AS segment_no, d, '00:00:00' AS opening_time, '23:59:59' AS closing_time
    FROM periods, range(7) days(d) WHERE close_day IS NULL
    UNION ALL
    SELECT response_id, period_no, 1, open_day, opens,
        CASE WHEN overnight OR closes = '00:00:00' THEN '23:59:59' ELSE closes END
    FROM complete
    UNION ALL
    SELECT response_id, period_no, 2, close_day, '00:00:00', closes FROM complete WHERE overnight)
SELECT response_id, period_no, segment_no::INT AS segment_no,
    '星期' || '日一二三四五六'[d + 1] AS business_weekday, opening_time, closing_time
FROM segments

SELECT accident_date, strftime(accident_date, '%Y%m%d')::INT AS day_id,
    '星期' || '一二三四五六日'[isodow(accident_date)] AS accident_weekday,
    (isodow(accident_date) > 5 OR coalesce(activity_name <> '無特殊活動', false))::INT AS is_holiday,
    coalesce(activity_name, '無特殊活動') AS national_activity
FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS accident_date)
LEFT JOIN national_activities ON activity_date = accident_date

-- uses: accident_facts, calendar_load
SELECT accident_id, accident_date, accident_time, accident_weekday, is_holiday, national_activity,
    latitude, longitude, death_count, injury_count,
    CASE WHEN death_count > 0 THEN 'fatal' WHEN injury_count > 0 THEN 'injury' ELSE 'damage' END AS point_class,
    concat_ws(chr(10), '事故日期時間：' || accident_date || ' ' || accident_time,
        '死亡：' || death_count || ' 人', '受傷：' || injury_count || ' 人') AS tooltip_text
FROM accident_facts JOIN calendar_load USING (accident_date)
WHERE year(accident_date) = 2024

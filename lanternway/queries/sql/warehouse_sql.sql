-- uses: calendar_load, accident_facts, environment_facts, party_facts, pedestrian_involved
SELECT national_activity, is_holiday, count(DISTINCT accident_date) AS days, count(accident_id) AS accidents,
    coalesce(sum(death_count), 0)::BIGINT AS deaths, coalesce(sum(injury_count), 0)::BIGINT AS injuries,
    count(*) FILTER (weather_condition LIKE '%雨%') AS rainy_accidents,
    count(*) FILTER (accident_id IN (SELECT accident_id FROM party_facts WHERE hit_and_run = 1))
        AS hit_and_run_accidents,
    count(*) FILTER (accident_id IN (SELECT accident_id FROM pedestrian_involved)) AS pedestrian_accidents,
    count(accident_id) / count(DISTINCT accident_date) AS daily_rate
FROM calendar_load LEFT JOIN accident_facts USING (accident_date) LEFT JOIN environment_facts USING (accident_id)
WHERE accident_date BETWEEN '2023-07-01' AND '2026-06-30'
GROUP BY national_activity, is_holiday

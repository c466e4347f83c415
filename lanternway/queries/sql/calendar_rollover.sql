-- uses: well_formed_rows
WITH days AS (
    SELECT date_trunc('month', day) AS month_start, count(*) AS days,
        count(*) FILTER (isodow(day) > 5 OR activity_name <> '無特殊活動') AS holidays
    FROM generate_series(DATE '2020-01-01', DATE '2027-12-31', INTERVAL 1 DAY) calendar(day)
    LEFT JOIN national_activities ON activity_date = day
    GROUP BY ALL),
accidents AS (
    SELECT date_trunc('month', accident_date) AS month_start, accident_id,
        count(DISTINCT row_hash) AS parties, count(*) FILTER (NOT is_valid) AS released,
        first(death_count ORDER BY delivered_at DESC, row_id) AS deaths,
        first(injury_count ORDER BY delivered_at DESC, row_id) AS injuries
    FROM well_formed_rows GROUP BY ALL)
SELECT year(month_start)::INT AS accident_year, month(month_start)::INT AS accident_month, days, holidays,
    count(accident_id) AS accidents, count(accident_id) AS environments,
    coalesce(sum(parties), 0)::BIGINT AS parties, coalesce(sum(deaths), 0)::BIGINT AS deaths,
    coalesce(sum(injuries), 0)::BIGINT AS injuries, coalesce(sum(released), 0)::BIGINT AS released_rows,
    (SELECT count(*) FROM tested_rows ANTI JOIN well_formed_rows USING (row_id)
        WHERE date_trunc('month', typed_date) = month_start) AS quarantined_rows
FROM days LEFT JOIN accidents USING (month_start)
GROUP BY month_start, days, holidays

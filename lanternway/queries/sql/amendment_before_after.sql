-- uses: pedestrian_involved
WITH labelled AS (
    SELECT *, accident_date < DATE '2023-06-30' AS is_before,
        CASE WHEN accident_id IN (SELECT accident_id FROM pedestrian_involved) THEN 'pedestrian'
            ELSE 'other' END AS cohort,
        DATE '2023-06-30' - min(accident_date) OVER () AS days_before,
        max(accident_date) OVER () - DATE '2023-06-29' AS days_after
    FROM described_accidents WHERE in_country)
SELECT region, cohort, count(*) FILTER (is_before) AS accidents_before,
    count(*) FILTER (NOT is_before) AS accidents_after,
    coalesce(sum(death_count) FILTER (is_before), 0)::BIGINT AS deaths_before,
    coalesce(sum(death_count) FILTER (NOT is_before), 0)::BIGINT AS deaths_after,
    CASE WHEN days_before > 0 THEN accidents_before / days_before END AS daily_rate_before,
    CASE WHEN days_after > 0 THEN accidents_after / days_after END AS daily_rate_after,
    100 * (daily_rate_after - daily_rate_before) / nullif(daily_rate_before, 0) AS change_pct
FROM labelled
GROUP BY region, cohort, days_before, days_after

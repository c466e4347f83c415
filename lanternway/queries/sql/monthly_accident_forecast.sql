-- uses: described_accidents
WITH counts AS (
    SELECT r.region, y, m, count(accident_id) AS n
    FROM (SELECT DISTINCT region FROM described_accidents WHERE in_country AND accident_year <= 2025) r
    CROSS JOIN range(2021, 2027) years(y) CROSS JOIN range(1, 13) months(m)
    LEFT JOIN described_accidents a
        ON in_country AND a.region = r.region AND accident_year = y AND accident_month = m
    GROUP BY ALL),
trends AS (
    SELECT region, greatest(regr_intercept(total, y - 2026), 0) AS next_year
    FROM (SELECT region, y, sum(n) AS total FROM counts WHERE y <= 2025 GROUP BY ALL) GROUP BY ALL),
seasons AS (SELECT m, sum(n) / sum(sum(n)) OVER () AS portion FROM counts WHERE y <= 2025 GROUP BY m)
SELECT region, m::INT AS accident_month, max(n) FILTER (y = 2026) AS actual_accidents,
    max(n) FILTER (y = 2025) AS last_year_accidents, round(max(next_year * portion), 4) AS forecast_accidents
FROM counts JOIN trends USING (region) JOIN seasons USING (m)
WHERE m <= 6
GROUP BY ALL

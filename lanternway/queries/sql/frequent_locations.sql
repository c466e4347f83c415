-- uses: valid_rows
SELECT accident_location, count(*) AS rows_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM valid_rows
WHERE accident_location IS NOT NULL
GROUP BY accident_location
QUALIFY rows_estimate * 1000 >= total_rows

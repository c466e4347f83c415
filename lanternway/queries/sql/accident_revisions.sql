-- uses: valid_rows
WITH heads AS (
    SELECT *, to_json([accident_category, death_count::VARCHAR, injury_count::VARCHAR])::VARCHAR AS outcome
    FROM valid_rows
    QUALIFY row_id = min(row_id) OVER (PARTITION BY accident_id, delivered_at)),
compared AS (
    SELECT *, outcome <> lag(outcome) OVER (PARTITION BY accident_id ORDER BY delivered_at) AS differs
    FROM heads)
SELECT accident_id, count(*) AS versions, count(*) FILTER (differs) AS changes,
    min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
    arg_min(death_count, delivered_at) AS first_death_count,
    arg_max(death_count, delivered_at) AS last_death_count,
    arg_min(injury_count, delivered_at) AS first_injury_count,
    arg_max(injury_count, delivered_at) AS last_injury_count,
    first_death_count = 0 AND last_death_count > 0 AS became_fatal
FROM compared
GROUP BY accident_id
HAVING count(*) > 1

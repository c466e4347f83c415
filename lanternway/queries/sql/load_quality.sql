-- uses: valid_rows
WITH landed AS (
    SELECT delivered_at, count(DISTINCT source_file) AS files, count(*) AS landed_rows,
        count(DISTINCT row_id) AS ids
    FROM accident_rows GROUP BY ALL),
loaded AS (
    SELECT delivered_at, count(*) AS n, count(DISTINCT accident_id) AS known,
        count(DISTINCT accident_id) FILTER (delivered_at = earliest) AS unseen,
        count(DISTINCT row_hash) AS hashes
    FROM (SELECT *, min(delivered_at) OVER (PARTITION BY accident_id) AS earliest FROM valid_rows)
    GROUP BY ALL)
SELECT delivered_at, files, landed_rows, landed_rows - ids AS repeated_rows,
    ids - coalesce(n, 0) AS rejected_rows, coalesce(n, 0) AS valid_rows, coalesce(known, 0) AS accidents,
    coalesce(unseen, 0) AS new_accidents, coalesce(n - hashes, 0) AS duplicate_parties
FROM landed LEFT JOIN loaded USING (delivered_at)

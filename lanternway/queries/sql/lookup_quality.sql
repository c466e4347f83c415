-- uses: place_answers
WITH crawls AS (
    SELECT fetched_at::DATE AS crawl_date, count(*) AS responses,
        count(*) FILTER (status IN ('ZERO_RESULTS', 'NOT_FOUND')) AS misses,
        count(*) FILTER (status IS NULL OR status IN ('OVER_QUERY_LIMIT', 'UNKNOWN_ERROR')) AS transient_errors,
        count(*) FILTER (status IN ('REQUEST_DENIED', 'INVALID_REQUEST')) AS permanent_errors
    FROM (SELECT fetched_at, answer ->> '$.status' AS status FROM place_answers)
    GROUP BY ALL)
SELECT crawl_date, responses, responses - misses - transient_errors - permanent_errors AS hits, misses,
    transient_errors, permanent_errors, misses / responses AS miss_rate,
    transient_errors + permanent_errors = 0 AND miss_rate <= 0.5 AS passed
FROM crawls

SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS answer
FROM place_responses

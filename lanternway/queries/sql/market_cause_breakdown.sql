-- uses: within_radius
WITH causes AS (
    SELECT market_lat, market_lon, count(*) AS n,
        least(6, row_number() OVER (PARTITION BY market_lat, market_lon
            ORDER BY count(*) DESC, cause_analysis_minor_individual))::INT AS position_no,
        CASE WHEN position_no = 6 THEN '其他' ELSE cause_analysis_minor_individual END AS cause
    FROM within_radius
    WHERE cause_analysis_minor_individual IS NOT NULL
    GROUP BY market_lat, market_lon, cause_analysis_minor_individual)
SELECT market_lat, market_lon, position_no, cause,
    CASE WHEN length(cause) <= 10 THEN cause ELSE cause[:10] || '…' END AS label,
    sum(n)::BIGINT AS pedestrian_rows
FROM causes
GROUP BY ALL

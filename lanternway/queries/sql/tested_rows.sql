-- uses: stripped_rows
SELECT *,
    CASE WHEN regexp_full_match(accident_date, '[0-9]{8}')
        THEN try_strptime(accident_date, '%Y%m%d')::DATE END AS typed_date,
    CASE WHEN regexp_full_match(accident_time, '[0-9]{1,6}')
        AND regexp_full_match(lpad(accident_time, 6, '0'), '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
        THEN regexp_replace(lpad(accident_time, 6, '0'), '(..)(..)(..)', '\1:\2:\3') END AS typed_time,
    CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
        AND abs(try_cast(longitude AS DOUBLE)) <= 180
        THEN try_cast(longitude AS DECIMAL(10, 6)) END AS typed_lon,
    CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?')
        AND abs(try_cast(latitude AS DOUBLE)) <= 90
        THEN try_cast(latitude AS DECIMAL(10, 6)) END AS typed_lat,
    coalesce(regexp_full_match(casualties_count, '死亡[0-9]{1,4};受傷[0-9]{1,4}'), false) AS has_casualties,
    coalesce(regexp_full_match(party_sequence, '[0-9]{1,4}'), false) AS has_sequence,
    coalesce(year(typed_date) >= 1, false) AND typed_time IS NOT NULL
        AND typed_lon IS NOT NULL AND typed_lat IS NOT NULL AS is_keyed,
    is_keyed AND year(typed_date) BETWEEN 2021 AND 2026 AND has_casualties AND has_sequence AS is_valid
FROM stripped_rows

-- uses: tested_rows
WITH typed AS (
    SELECT * REPLACE (
        typed_date AS accident_date, typed_time AS accident_time,
        typed_lon AS longitude, typed_lat AS latitude,
        try_cast(party_sequence AS INT) AS party_sequence,
        CASE WHEN regexp_full_match(speed_limit_primary_party, '[0-9]{1,4}')
            THEN speed_limit_primary_party::INT END AS speed_limit_primary_party,
        CASE WHEN gender IS NULL OR gender NOT IN ('男', '女') THEN -1
            WHEN regexp_full_match(age, '-?[0-9]{1,4}') THEN age::INT END AS age),
        try_cast(split_part(casualties_count, ';', 1)[3:] AS INT) AS death_count,
        try_cast(split_part(casualties_count, ';', 2)[3:] AS INT) AS injury_count,
        strftime(typed_date, '%Y%m%d')
            || sha256(concat_ws('|', typed_date, typed_time, typed_lon, typed_lat))[:16] AS accident_id
    FROM tested_rows
    WHERE is_keyed AND has_casualties AND has_sequence)
SELECT *,
    sha256(concat_ws('|', accident_id, party_sequence, coalesce(age::VARCHAR, 'nan'),
        coalesce(gender, 'nan'), coalesce(cause_analysis_minor_individual, 'nan'),
        coalesce(impact_point_minor_other, 'nan')))[:32] AS row_hash
FROM typed

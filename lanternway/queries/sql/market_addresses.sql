-- uses: place_details
WITH addresses AS (
    SELECT response_id,
        replace(coalesce(answer ->> '$.result.formatted_address', '無地址資訊'), '台', '臺') AS address
    FROM place_answers SEMI JOIN place_details USING (response_id)),
cities AS (
    SELECT response_id, city, load_region
    FROM addresses JOIN city_regions ON contains(address, city)
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY strpos(address, city)) = 1),
zipcodes AS (
    SELECT response_id, substring(address, place, width) AS zipcode
    FROM addresses, unnest(range(1, length(address) + 1)) p(place), range(3, 7) w(width)
    WHERE length(zipcode) = width AND regexp_full_match(zipcode, '\p{Nd}+')
        AND NOT regexp_matches(address[:place - 1], '(No|NO)\.? ?$')
        AND NOT regexp_matches(address[place + width:], '^ ?[號巷弄]')
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY place, width DESC) = 1)
SELECT response_id, regexp_replace(address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS area_road,
    coalesce(load_region, '無匹配地區資訊') AS region, coalesce(city, '無匹配縣市資訊') AS city,
    CASE WHEN contains(address, '區')
        THEN regexp_replace(address[:strpos(address, '區')],
            '^([^縣]*縣)?([^市]*市)?([^路]*路)?([^街]*街)?([^段]*段)?([^巷]*巷)?([^樓]*樓)?', '')
        ELSE '無匹配第二、三行政區' END AS district,
    coalesce(zipcode, '無匹配郵遞區號') AS zipcode
FROM addresses LEFT JOIN cities USING (response_id) LEFT JOIN zipcodes USING (response_id)

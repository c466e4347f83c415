-- uses: described_accidents, party_facts
SELECT accident_year, has_person_on_foot, has_pedestrian, is_person_vehicle, count(*) AS accidents,
    sum(death_count)::BIGINT AS deaths, sum(injury_count)::BIGINT AS injuries
FROM (SELECT *,
        accident_id IN (SELECT accident_id FROM party_facts
            WHERE vehicle_type_major = '人' AND vehicle_type_minor <> '乘客') AS has_person_on_foot,
        accident_id IN (SELECT accident_id FROM party_facts WHERE vehicle_type_minor = '行人') AS has_pedestrian,
        type_group IS NOT DISTINCT FROM '人與車' AS is_person_vehicle
    FROM described_accidents)
GROUP BY ALL

-- uses: pedestrian_caused, quarterly_deaths, pedestrian_bands, running_by_severity, running_by_type, primary_party_ages, top_causes
SELECT mart, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (SELECT 'pedestrian_involved' AS mart, count(*) AS row_count, sum(injury_count) AS total
        FROM pedestrian_involved
    UNION ALL SELECT 'pedestrian_caused', count(*), sum(injury_count) FROM pedestrian_caused
    UNION ALL SELECT 'quarterly_deaths', count(*), sum(deaths) FROM quarterly_deaths
    UNION ALL SELECT 'pedestrian_bands', count(*), sum(injuries) FROM pedestrian_bands
    UNION ALL SELECT 'running_by_severity', count(*), sum(running_accidents) FROM running_by_severity
    UNION ALL SELECT 'running_by_type', count(*), sum(running_accidents) FROM running_by_type
    UNION ALL SELECT 'primary_party_ages', count(*), sum(parties) FROM primary_party_ages
    UNION ALL SELECT 'top_causes', count(*), sum(parties) FROM top_causes)

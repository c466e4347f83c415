-- uses: market_accidents
SELECT period_label, area_level, parent_area, area, count(*) AS accidents, avg(pdi_score) AS mean_pdi,
    sum(death_count)::BIGINT AS deaths, sum(injury_count)::BIGINT AS injuries
FROM (SELECT *, unnest(['nation', 'region', 'city', 'market']) AS area_level,
        unnest(['all', 'all', 'all', city]) AS parent_area, unnest(['all', region, city, market_name]) AS area
    FROM market_accidents), unnest([accident_year::VARCHAR, 'all']) p(period_label)
GROUP BY ALL

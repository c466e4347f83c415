-- uses: described_accidents, party_facts
SELECT *,
    vehicle_type_major || CASE WHEN vehicle_type_major IN ('小客車', '小貨車') THEN '(含客、貨兩用)' ELSE '' END
        AS vehicle_group,
    CASE WHEN cause_analysis_major_individual IN ('行人(或乘客)', '非駕駛者') THEN '非駕駛者(行人或乘客)'
        WHEN cause_analysis_major_individual IN ('駕駛人', '無(車輛駕駛者因素)') THEN '駕駛者'
        ELSE cause_analysis_major_individual END AS cause_group
FROM party_facts JOIN described_accidents USING (accident_id)

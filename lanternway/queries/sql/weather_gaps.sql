-- uses: accident_cell_hours, snapped_readings
WITH due AS (
    SELECT DISTINCT accident_year AS stage_year, m::INT AS stage_month, cell_lat, cell_lon,
        make_date(accident_year, m, 1) AS start_date, last_day(start_date) <= DATE '2026-08-02' AS is_complete
    FROM accident_cell_hours, range(1, 13) months(m)
    WHERE start_date <= DATE '2026-08-02')
SELECT stage_year, stage_month, cell_lat, cell_lon, is_complete, start_date,
    least(last_day(start_date), DATE '2026-08-02') AS end_date,
    ((row_number() OVER (PARTITION BY start_date ORDER BY cell_lat, cell_lon) - 1) // 50)::INT AS batch_no
FROM due d
WHERE NOT is_complete OR NOT EXISTS (
    SELECT 1 FROM snapped_readings s
    WHERE s.stage_year = d.stage_year AND s.stage_month = d.stage_month
        AND s.cell_lat = d.cell_lat AND s.cell_lon = d.cell_lon)

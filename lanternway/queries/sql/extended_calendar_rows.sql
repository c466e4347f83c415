-- uses: well_formed_rows
SELECT * FROM well_formed_rows WHERE year(accident_date) BETWEEN 2020 AND 2027

-- uses: well_formed_rows
SELECT * FROM well_formed_rows WHERE is_valid

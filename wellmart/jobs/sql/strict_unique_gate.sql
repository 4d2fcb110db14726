-- uses: export_duplicates
SELECT row_no, api_well_number, reporting_year, key_rows,
       count(DISTINCT (api_well_number, reporting_year)) OVER () AS repeated_keys
FROM export_duplicates ORDER BY row_no LIMIT 5

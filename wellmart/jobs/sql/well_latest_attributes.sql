-- uses: keyed_well_years
SELECT api_well_number, max(reporting_year) AS last_year,
       max(reporting_year) FILTER (well_status_code IS NOT NULL) AS status_year,
       arg_max(COLUMNS('_code$|_name$|^county$|^town$|_field$|_formation$|_column$'), reporting_year)
FROM keyed_well_years GROUP BY api_well_number

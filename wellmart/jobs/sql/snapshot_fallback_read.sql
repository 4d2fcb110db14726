-- uses: merge_well_years
SELECT nullif(api_well_number, '') AS api_well_number, reporting_year, months_in_production,
       oil_produced_bbl, gas_produced_mcf, water_produced_bbl,
       nullif(COLUMNS('_code$|_name$|^county$|^town$|_field$|_formation$|_column$'), ''),
       records_aggregated
FROM merge_well_years

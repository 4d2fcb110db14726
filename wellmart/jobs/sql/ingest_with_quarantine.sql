-- uses: cleaned_export
SELECT *, CASE WHEN api_well_number IS NULL THEN 'null_well'
               WHEN reporting_year IS NULL THEN 'null_year'
               WHEN least(months_in_production, gas_produced_mcf, water_produced_bbl,
                          oil_produced_bbl) < 0 THEN 'negative'
               ELSE 'loaded' END AS outcome
FROM cleaned_export

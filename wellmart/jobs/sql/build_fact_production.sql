-- uses: keyed_well_years
SELECT md5(api_well_number) AS well_sk, reporting_year AS year_sk,
       oil_produced_bbl, gas_produced_mcf, water_produced_bbl, months_in_production,
       api_well_number, reporting_year, county
FROM keyed_well_years

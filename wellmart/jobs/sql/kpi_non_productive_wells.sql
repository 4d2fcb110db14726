-- uses: keyed_measures
SELECT * EXCLUDE (records_aggregated),
       CASE WHEN oil_produced_bbl = 0 AND gas_produced_mcf = 0 AND months_in_production = 0 THEN 'both'
            WHEN oil_produced_bbl = 0 AND gas_produced_mcf = 0 THEN 'no_volume'
            WHEN months_in_production = 0 THEN 'no_months' END AS reason
FROM keyed_measures
WHERE reason IS NOT NULL

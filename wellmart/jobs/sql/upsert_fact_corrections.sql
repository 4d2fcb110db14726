-- uses: keyed_measures, restating_reports
WITH winners AS (
    SELECT * FROM restating_reports
    QUALIFY row_number() OVER (PARTITION BY api_well_number, reporting_year
                               ORDER BY filed_at DESC, report_id DESC) = 1
)
SELECT * EXCLUDE (records_aggregated), NULL::BIGINT AS report_id
FROM keyed_measures ANTI JOIN winners USING (api_well_number, reporting_year)
UNION ALL
SELECT api_well_number, reporting_year, least(12, coalesce(months_in_production, 0)),
       coalesce(oil_produced_bbl, 0), coalesce(gas_produced_mcf, 0), coalesce(water_produced_bbl, 0),
       report_id
FROM winners WHERE report_kind = 'correction'

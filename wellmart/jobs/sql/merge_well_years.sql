-- uses: merged_measures, ranked_filings
SELECT m.* EXCLUDE (records_aggregated),
       well_status_code, well_type_code, company_name, county, town,
       production_field, producing_formation, well_name, new_georeferenced_column,
       records_aggregated
FROM merged_measures m
LEFT JOIN ranked_filings r
       ON r.api_well_number = m.api_well_number AND r.reporting_year = m.reporting_year AND place = 1

-- uses: keyed_measures, ranked_filings
SELECT m.* EXCLUDE (records_aggregated)
           REPLACE (greatest(months_in_production, 0) AS months_in_production),
       picked.* EXCLUDE (api_well_number, reporting_year), records_aggregated
FROM keyed_measures m
JOIN (
    SELECT api_well_number, reporting_year,
           arg_min(well_status_code, place) AS well_status_code,
           arg_min(well_type_code, place) AS well_type_code,
           arg_min(company_name, place) AS company_name,
           arg_min(county, place) AS county,
           arg_min(town, place) AS town,
           arg_min(production_field, place) AS production_field,
           arg_min(producing_formation, place) AS producing_formation,
           arg_min(well_name, place) AS well_name,
           arg_min(new_georeferenced_column, place) AS new_georeferenced_column
    FROM ranked_filings GROUP BY ALL
) picked USING (api_well_number, reporting_year)

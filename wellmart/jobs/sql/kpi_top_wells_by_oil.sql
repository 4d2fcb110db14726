-- uses: keyed_measures, build_dim_well
SELECT reporting_year,
       row_number() OVER (PARTITION BY reporting_year
                          ORDER BY oil_produced_bbl DESC, api_well_number)::INT AS oil_rank,
       api_well_number, oil_produced_bbl,
       reporting_year IS NOT DISTINCT FROM
           max(reporting_year) FILTER (reporting_year <= 2024) OVER () AS is_latest_year,
       well_name, company_name, county, production_field, well_status_desc, well_type_desc
FROM keyed_measures JOIN build_dim_well USING (api_well_number)
QUALIFY oil_rank <= 10

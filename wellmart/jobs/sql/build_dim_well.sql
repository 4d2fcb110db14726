-- uses: merge_well_years
SELECT md5(api_well_number) AS well_sk, api_well_number,
       min(reporting_year) OVER well AS first_year, max(reporting_year) OVER well AS last_year,
       sum(oil_produced_bbl) OVER well AS lifetime_oil_bbl,
       sum(gas_produced_mcf) OVER well AS lifetime_gas_mcf,
       sum(water_produced_bbl) OVER well AS lifetime_water_bbl,
       well_status_code, coalesce(status_desc, 'Unknown / Not Applicable') AS well_status_desc,
       well_type_code, coalesce(type_desc, 'Unknown / Other') AS well_type_desc,
       company_name, county, town, production_field, producing_formation, well_name,
       new_georeferenced_column
FROM merge_well_years
LEFT JOIN well_status_codes ON status_code = well_status_code
LEFT JOIN well_type_codes ON type_code = well_type_code
WHERE api_well_number IS NOT NULL
WINDOW well AS (PARTITION BY api_well_number)
QUALIFY row_number() OVER (
    PARTITION BY api_well_number
    ORDER BY months_in_production DESC,
             oil_produced_bbl + gas_produced_mcf + water_produced_bbl DESC,
             reporting_year DESC NULLS FIRST) = 1

-- uses: stage_annual_production
SELECT *, row_number() OVER (
    PARTITION BY api_well_number, reporting_year
    ORDER BY months_in_production DESC NULLS LAST,
             coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0)
                 + coalesce(water_produced_bbl, 0) DESC,
             well_name IS NULL, company_name IS NULL,
             production_field IS NULL, producing_formation IS NULL,
             well_status_code, well_type_code, company_name, county, town,
             production_field, producing_formation, well_name, new_georeferenced_column
) AS place
FROM stage_annual_production
WHERE api_well_number IS NOT NULL AND reporting_year IS NOT NULL

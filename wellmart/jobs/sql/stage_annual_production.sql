SELECT api_well_number, api_hole_number,
       upper(trim(well_status_code, ' ')) AS well_status_code,
       upper(trim(well_type_code, ' ')) AS well_type_code,
       trim(company_name, ' ') AS company_name,
       trim(county, ' ') AS county,
       trim(town, ' ') AS town,
       trim(production_field, ' ') AS production_field,
       trim(producing_formation, ' ') AS producing_formation,
       trim(well_name, ' ') AS well_name,
       months_in_production, gas_produced_mcf, water_produced_bbl, oil_produced_bbl, reporting_year,
       trim(new_georeferenced_column, ' ') AS new_georeferenced_column
FROM annual_production

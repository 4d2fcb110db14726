-- uses: snapshot=merge_well_years, mart=revised_well_years
SELECT api_well_number, reporting_year,
       CASE WHEN o.records_aggregated IS NULL THEN 'added'
            WHEN n.records_aggregated IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           if(o.months_in_production != n.months_in_production, 'months_in_production', NULL),
           if(abs(o.oil_produced_bbl - n.oil_produced_bbl) > 1e-6, 'oil_produced_bbl', NULL),
           if(abs(o.gas_produced_mcf - n.gas_produced_mcf) > 1e-6, 'gas_produced_mcf', NULL),
           if(abs(o.water_produced_bbl - n.water_produced_bbl) > 1e-6, 'water_produced_bbl', NULL),
           if(concat(o.well_status_code) != concat(n.well_status_code), 'well_status_code', NULL),
           if(concat(o.well_type_code) != concat(n.well_type_code), 'well_type_code', NULL),
           if(concat(o.company_name) != concat(n.company_name), 'company_name', NULL),
           if(concat(o.county) != concat(n.county), 'county', NULL),
           if(concat(o.town) != concat(n.town), 'town', NULL),
           if(concat(o.production_field) != concat(n.production_field), 'production_field', NULL),
           if(concat(o.producing_formation) != concat(n.producing_formation), 'producing_formation', NULL),
           if(concat(o.well_name) != concat(n.well_name), 'well_name', NULL),
           if(concat(o.new_georeferenced_column) != concat(n.new_georeferenced_column),
              'new_georeferenced_column', NULL),
           if(o.records_aggregated != n.records_aggregated, 'records_aggregated', NULL))
       END AS changed_columns,
       o.oil_produced_bbl AS old_oil_bbl, n.oil_produced_bbl AS new_oil_bbl
FROM snapshot o FULL JOIN mart n USING (api_well_number, reporting_year)
WHERE api_well_number != '' AND reporting_year IS NOT NULL AND changed_columns IS DISTINCT FROM ''

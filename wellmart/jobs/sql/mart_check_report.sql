-- uses: merge_well_years, build_dim_year, build_dim_well
WITH checks AS (
    SELECT 'well_years', unnest([
        ('api_well_number', 'not_null', count(*) - count(api_well_number)),
        ('reporting_year', 'not_null', count(*) - count(reporting_year)),
        ('months_in_production', 'between_inclusive',
         count(*) FILTER (months_in_production NOT BETWEEN 0 AND 12)),
        ('oil_produced_bbl', 'non_negative', count(*) FILTER (oil_produced_bbl < 0)),
        ('gas_produced_mcf', 'non_negative', count(*) FILTER (gas_produced_mcf < 0)),
        ('water_produced_bbl', 'non_negative', count(*) FILTER (water_produced_bbl < 0)),
        ('api_well_number,reporting_year', 'unique_combination',
         count(*) - count(DISTINCT (api_well_number, reporting_year)))
    ], recursive := true) FROM merge_well_years
    UNION ALL
    SELECT 'dim_year', unnest([
        ('year_sk', 'not_null', count(*) - count(year_sk)),
        ('year', 'not_null', count(*) - count(year)),
        ('decade_start', 'not_null', count(*) - count(decade_start)),
        ('year_sk', 'unique', count(year_sk) - count(DISTINCT year_sk))
    ], recursive := true) FROM build_dim_year
    UNION ALL
    SELECT 'dim_well', unnest([
        ('well_sk', 'not_null', count(*) - count(well_sk)),
        ('api_well_number', 'not_null', count(*) - count(api_well_number)),
        ('first_year', 'not_null', count(*) - count(first_year)),
        ('last_year', 'not_null', count(*) - count(last_year)),
        ('well_sk', 'unique', count(well_sk) - count(DISTINCT well_sk)),
        ('api_well_number', 'unique', count(api_well_number) - count(DISTINCT api_well_number)),
        ('lifetime_oil_bbl', 'non_negative', count(*) FILTER (lifetime_oil_bbl < 0)),
        ('lifetime_gas_mcf', 'non_negative', count(*) FILTER (lifetime_gas_mcf < 0)),
        ('lifetime_water_bbl', 'non_negative', count(*) FILTER (lifetime_water_bbl < 0)),
        ('well_status_code', 'relationships', count(well_status_code) - count(status_code)),
        ('well_type_code', 'relationships', count(well_type_code) - count(type_code))
    ], recursive := true)
    FROM build_dim_well
    LEFT JOIN well_status_codes ON status_code = well_status_code
    LEFT JOIN well_type_codes ON type_code = well_type_code
)
SELECT relation, column_name, check_name,
       if(check_name = 'relationships', 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM checks AS c(relation, column_name, check_name, failures)

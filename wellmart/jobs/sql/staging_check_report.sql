-- uses: stage_annual_production
WITH checks AS (
    SELECT unnest([
        ('api_well_number', 'not_null', 'error', count(*) - count(api_well_number)),
        ('reporting_year', 'not_null', 'error', count(*) - count(reporting_year)),
        ('reporting_year', 'non_future_year', 'error', count(*) FILTER (reporting_year > 2024)),
        ('months_in_production', 'between_inclusive', 'warn',
         count(*) FILTER (months_in_production NOT BETWEEN 0 AND 12)),
        ('oil_produced_bbl', 'non_negative', 'warn', count(*) FILTER (oil_produced_bbl < 0)),
        ('gas_produced_mcf', 'non_negative', 'warn', count(*) FILTER (gas_produced_mcf < 0)),
        ('water_produced_bbl', 'non_negative', 'warn', count(*) FILTER (water_produced_bbl < 0)),
        ('oil_produced_bbl', 'max_null_proportion', 'warn',
         (5 * count(oil_produced_bbl) < 2 * count(*))::BIGINT),
        ('gas_produced_mcf', 'max_null_proportion', 'warn',
         (5 * count(gas_produced_mcf) < 2 * count(*))::BIGINT),
        ('water_produced_bbl', 'max_null_proportion', 'warn',
         (5 * count(water_produced_bbl) < 2 * count(*))::BIGINT),
        ('well_status_code', 'accepted_values', 'warn', count(DISTINCT well_status_code)
         FILTER (well_status_code NOT IN ('AC', 'IN', 'NR', 'PA', 'VP'))),
        ('well_type_code', 'accepted_values', 'warn', count(DISTINCT well_type_code)
         FILTER (well_type_code NOT IN ('GD', 'OD', 'NL')))
    ], recursive := true) FROM stage_annual_production
)
SELECT 'staging' AS relation, *, if(failures = 0, 'pass', severity) AS status
FROM checks AS c(column_name, check_name, severity, failures)

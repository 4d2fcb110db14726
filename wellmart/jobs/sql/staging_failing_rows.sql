-- uses: stage_annual_production
SELECT c[1] AS check_name, c[2] AS column_name, c[3] AS severity,
       api_well_number, reporting_year, company_name,
       months_in_production, oil_produced_bbl, gas_produced_mcf, water_produced_bbl
FROM (
    SELECT *, unnest([
        ('not_null', 'api_well_number', 'error', api_well_number IS NULL),
        ('not_null', 'reporting_year', 'error', reporting_year IS NULL),
        ('non_future_year', 'reporting_year', 'error', reporting_year > 2024),
        ('between_inclusive', 'months_in_production', 'warn', months_in_production NOT BETWEEN 0 AND 12),
        ('non_negative', 'oil_produced_bbl', 'warn', oil_produced_bbl < 0),
        ('non_negative', 'gas_produced_mcf', 'warn', gas_produced_mcf < 0),
        ('non_negative', 'water_produced_bbl', 'warn', water_produced_bbl < 0)]) AS c
    FROM stage_annual_production)
WHERE c[4]

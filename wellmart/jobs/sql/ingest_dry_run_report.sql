-- uses: cleaned_export, export_duplicates
WITH rules AS (
    SELECT unnest([
        ('non_null', 'api_well_number', count(*) - count(api_well_number)),
        ('non_null', 'reporting_year', count(*) - count(reporting_year)),
        ('non_negative', 'months_in_production', count(*) FILTER (months_in_production < 0)),
        ('non_negative', 'gas_produced_mcf', count(*) FILTER (gas_produced_mcf < 0)),
        ('non_negative', 'water_produced_bbl', count(*) FILTER (water_produced_bbl < 0)),
        ('non_negative', 'oil_produced_bbl', count(*) FILTER (oil_produced_bbl < 0)),
        ('unique_key', 'api_well_number,reporting_year', (SELECT count(*) FROM export_duplicates))
    ], recursive := true), count(*) FROM cleaned_export
)
SELECT rule, column_name, violations,
       CASE WHEN violations = 0 THEN 'pass' WHEN rule = 'unique_key' THEN 'warn' ELSE 'error' END AS status,
       total_rows, bool_and(violations = 0 OR rule = 'unique_key') OVER () AS would_load
FROM rules AS r(rule, column_name, violations, total_rows)

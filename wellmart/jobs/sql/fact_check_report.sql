-- uses: build_fact_production
WITH checks AS (
    SELECT unnest([
        ('well_sk,year_sk', 'unique_combination', count(*) - count(DISTINCT (well_sk, year_sk))),
        ('well_sk', 'not_null', count(*) - count(well_sk)),
        ('year_sk', 'not_null', count(*) - count(year_sk)),
        ('reporting_year', 'not_null', count(*) - count(reporting_year)),
        ('months_in_production', 'non_negative', count(*) FILTER (months_in_production < 0)),
        ('oil_produced_bbl', 'non_negative', count(*) FILTER (oil_produced_bbl < 0)),
        ('gas_produced_mcf', 'non_negative', count(*) FILTER (gas_produced_mcf < 0)),
        ('water_produced_bbl', 'non_negative', count(*) FILTER (water_produced_bbl < 0)),
        ('months_in_production', 'between_inclusive',
         count(*) FILTER (months_in_production NOT BETWEEN 0 AND 12))
    ], recursive := true) FROM build_fact_production
)
SELECT 'fact' AS relation, column_name, check_name, 'error' AS severity, failures,
       if(failures = 0, 'pass', 'error') AS status
FROM checks AS c(column_name, check_name, failures)

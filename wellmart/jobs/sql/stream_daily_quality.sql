SELECT make_timestamp(epoch_us(filed_at))::DATE AS filed_on, count(*) AS reports,
       count(*) FILTER (api_well_number IS NULL OR reporting_year IS NULL) AS null_keys,
       count(*) FILTER (reporting_year > 2024) AS future_years,
       count(*) FILTER (months_in_production NOT BETWEEN 0 AND 12) AS bad_months,
       count(*) FILTER (oil_produced_bbl < 0 OR gas_produced_mcf < 0 OR water_produced_bbl < 0) AS negative_volumes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(filed_at) > 86400000000) AS arrived_late,
       CASE WHEN null_keys > 0 OR future_years > 0 THEN 'error'
            WHEN bad_months > 0 OR negative_volumes > 0 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT DISTINCT * FROM late_reports) GROUP BY filed_on

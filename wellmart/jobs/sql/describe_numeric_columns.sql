-- uses: merged_measures
SELECT column_name, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value
FROM (SELECT unnest(['reporting_year', 'months_in_production', 'oil_produced_bbl', 'gas_produced_mcf',
                     'water_produced_bbl', 'records_aggregated']) AS column_name)
LEFT JOIN (UNPIVOT (SELECT COLUMNS(* EXCLUDE (api_well_number))::DOUBLE FROM merged_measures)
           ON COLUMNS(*) INTO NAME column_name VALUE v) USING (column_name)
GROUP BY column_name

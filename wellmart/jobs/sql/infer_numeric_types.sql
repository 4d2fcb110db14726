-- uses: records=export_records, cleaned_fields
SELECT column_name, count(number) AS non_null,
       count(*) FILTER (number != floor(number) OR abs(number) > 2 ** 53) AS not_whole,
       if(not_whole = 0, 'bigint', 'double') AS chosen_type,
       min(number) AS min_value, max(number) AS max_value
FROM (SELECT unnest(['months_in_production', 'gas_produced_mcf', 'water_produced_bbl',
                     'oil_produced_bbl', 'reporting_year']) AS column_name)
LEFT JOIN cleaned_fields USING (column_name)
GROUP BY column_name

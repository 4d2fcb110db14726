-- uses: profile_csv_files, cleaned_files
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, api_well_number, reporting_year) AS key_rows
    FROM cleaned_files
), faults AS (
    SELECT file_id, record_count AS records, long_records,
           count(record_no) - count(api_well_number) AS null_wells,
           count(record_no) - count(reporting_year) AS null_years,
           CASE WHEN min(months_in_production) < 0 THEN 'months_in_production'
                WHEN min(gas_produced_mcf) < 0 THEN 'gas_produced_mcf'
                WHEN min(water_produced_bbl) < 0 THEN 'water_produced_bbl'
                WHEN min(oil_produced_bbl) < 0 THEN 'oil_produced_bbl' END AS negative_column,
           count(*) FILTER (key_rows > 1) AS duplicate_rows
    FROM profile_csv_files LEFT JOIN counted USING (file_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN records = 0 THEN 'empty' WHEN long_records > 0 THEN 'malformed'
               WHEN null_wells + null_years > 0 THEN 'null_key'
               WHEN negative_column IS NOT NULL THEN 'negative'
               WHEN duplicate_rows > 0 THEN 'warn' ELSE 'pass' END AS verdict
FROM faults

-- uses: merged_measures
SELECT * FROM merged_measures WHERE api_well_number IS NOT NULL AND reporting_year IS NOT NULL

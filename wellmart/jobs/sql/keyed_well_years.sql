-- uses: merge_well_years
SELECT * FROM merge_well_years WHERE api_well_number IS NOT NULL AND reporting_year IS NOT NULL

-- uses: annual_production=all_filings, merge_well_years
SELECT * FROM merge_well_years

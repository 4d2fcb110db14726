-- uses: annual_production=standing_filings, merge_well_years
SELECT * FROM merge_well_years

-- uses: annual_production=standing_filings, build_fact_production, build_dim_well, build_dim_year
-- uses: keyed_well_years, kpi_top_wells_by_oil, kpi_wells_by_status, kpi_non_productive_wells
SELECT f.*, w.first_year, w.last_year, w.lifetime_oil_bbl, w.company_name,
       w.well_status_desc, w.well_type_desc, y.decade_label, t.oil_rank,
       s.wells AS status_wells, n.reason IS NOT NULL AS non_productive
FROM build_fact_production f
JOIN build_dim_well w ON w.well_sk = f.well_sk
JOIN build_dim_year y ON y.year_sk = f.year_sk
JOIN keyed_well_years k ON k.api_well_number = f.api_well_number AND k.reporting_year = f.year_sk
JOIN kpi_wells_by_status s
  ON s.reporting_year = f.year_sk AND s.well_status_code IS NOT DISTINCT FROM k.well_status_code
LEFT JOIN kpi_top_wells_by_oil t
       ON t.api_well_number = f.api_well_number AND t.reporting_year = f.year_sk
LEFT JOIN kpi_non_productive_wells n
       ON n.api_well_number = f.api_well_number AND n.reporting_year = f.year_sk
